SELECT grouping(country_code, category_id, week)::INT AS level, country_code, category_id, week,
    count(*) AS fact_rows, count(DISTINCT video_id) AS videos,
-- include: engagement_measures
FROM (SELECT *, date_trunc('week', extract_date)::DATE AS week FROM chart_facts)
GROUP BY CUBE (country_code, category_id, week)
HAVING count(*) > 0
