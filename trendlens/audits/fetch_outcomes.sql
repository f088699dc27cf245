WITH RECURSIVE
-- include: walked_fetches
SELECT run_id, extract_date, country_code, coalesce(outcome, 'missing_page') AS outcome,
       coalesce(good_pages, 0) AS good_pages,
       CASE WHEN outcome = 'complete' THEN len(items) ELSE 0 END AS video_count, n AS requests
FROM (SELECT run_id, extract_date, country_code, count(*) AS n FROM requests GROUP BY ALL)
LEFT JOIN walks USING (run_id, extract_date, country_code)
