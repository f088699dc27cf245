WITH
-- include: snapshot_entries
SELECT extract_date, country_code, origin, count(*) AS fact_rows,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM (
    SELECT extract_date, country_code, views, 'stored' AS origin FROM chart_facts
    UNION ALL
    SELECT extract_date, country_code, views, 'backfilled'
    FROM entries ANTI JOIN chart_facts USING (extract_date, country_code)
    WHERE extract_date IS NOT NULL
)
GROUP BY ALL
