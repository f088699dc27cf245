WITH
-- include: snapshot_entries
SELECT extract_date, count(*) AS snapshots, count(*) FILTER (n = 0) AS empty_snapshots,
       count(*) FILTER (days_late > 0) AS late_snapshots,
       coalesce(sum(n) FILTER (days_late > 0), 0)::BIGINT AS late_videos,
       greatest(max(days_late), 0)::INT AS most_days_late
FROM (
    SELECT extract_date, coalesce(len(videos), 0) AS n,
           timezone('UTC', written_at)::DATE - extract_date AS days_late
    FROM snapshots WHERE extract_date IS NOT NULL
)
GROUP BY ALL
