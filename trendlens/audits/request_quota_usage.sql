WITH RECURSIVE
-- include: walked_fetches
, supplying AS (
    SELECT request_id, country_code AS chart
    FROM walk SEMI JOIN latest_complete USING (run_id, extract_date, country_code)
)
SELECT extract_date, count(*) AS requests, count(DISTINCT chart) AS charts, count(chart) AS used,
       count(*) FILTER (chart IS NULL) / count(*) AS wasted_share
FROM requests LEFT JOIN supplying USING (request_id)
GROUP BY extract_date
