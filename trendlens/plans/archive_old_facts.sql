SELECT CASE WHEN extract_date > (SELECT max(extract_date) FROM chart_facts) - 30 THEN 'live' ELSE 'archive' END AS store,
       country_code, min(extract_date) AS first_date, max(extract_date) AS last_date, count(*) AS fact_rows,
       coalesce(sum(views), 0)::BIGINT AS total_views, coalesce(sum(likes), 0)::BIGINT AS total_likes
FROM chart_facts GROUP BY 1, 2
