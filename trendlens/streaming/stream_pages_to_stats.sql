WITH RECURSIVE
-- include: walked_fetches
, loaded AS (
    SELECT country_code, count(*) AS fact_rows, sum(try_cast(
        regexp_extract(item ->> '$.statistics.viewCount', '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT
    )) AS total_views
    FROM (SELECT country_code, unnest(items) AS item FROM latest_complete) GROUP BY 1
), requested AS (
    SELECT country_code, string_agg(extract_date, ',' ORDER BY extract_date) FILTER (NOT is_fetched) AS failed_dates
    FROM (SELECT country_code, extract_date, bool_or(outcome = 'complete') AS is_fetched FROM (
        SELECT country_code, extract_date, outcome FROM walks
        UNION ALL SELECT country_code, extract_date, 'requested' FROM chart_pages
    ) GROUP BY 1, 2)
    GROUP BY 1
)
SELECT country_code, coalesce(fact_rows, 0) AS fact_rows, coalesce(total_views, 0)::BIGINT AS total_views,
       coalesce(failed_dates, '') AS failed_dates
FROM requested LEFT JOIN loaded USING (country_code)
