WITH RECURSIVE
-- include: walked_fetches
, expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT extract_date) FROM chart_pages)) AS extract_date, country_code
    FROM chart_countries WHERE trim(country_code, ' ') <> ''
), tries AS (
    SELECT DISTINCT run_id, extract_date, country_code, coalesce(outcome, 'missing_page') AS outcome
    FROM chart_pages LEFT JOIN walks USING (run_id, extract_date, country_code)
)
SELECT extract_date, country_code, count(run_id) AS attempts,
       coalesce(arg_max(outcome, run_id), 'not_requested') AS last_outcome
FROM expected LEFT JOIN tries USING (extract_date, country_code)
GROUP BY ALL HAVING count(*) FILTER (outcome = 'complete') = 0
