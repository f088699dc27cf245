WITH
-- include: snapshot_entries
, stored AS (
    SELECT extract_date, country_code, count(*) AS n, sum(views) AS views FROM chart_facts GROUP BY ALL
), reloaded AS (
    SELECT s.extract_date, s.country_code, count(position) AS n, coalesce(sum(views), 0) AS views
    FROM snapshots s LEFT JOIN entries USING (object_key)
    WHERE s.extract_date IS NOT NULL GROUP BY ALL
)
SELECT extract_date, country_code,
       CASE WHEN reloaded.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(stored.n, 0) AS rows_before,
       coalesce(reloaded.n, stored.n) AS rows_after,
       coalesce(reloaded.views, stored.views, 0)::BIGINT AS total_views
FROM stored FULL JOIN reloaded USING (extract_date, country_code)
