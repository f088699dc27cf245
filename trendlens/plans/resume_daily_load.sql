WITH
-- include: snapshot_entries
SELECT s.extract_date, count(DISTINCT object_key) AS snapshots, count(position) AS fact_rows,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM snapshots s LEFT JOIN entries USING (object_key)
WHERE s.extract_date IS NOT NULL
GROUP BY ALL
