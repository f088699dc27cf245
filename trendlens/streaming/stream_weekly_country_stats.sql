SELECT country_code, date_trunc('week', extract_date)::DATE AS week, count(*) AS observations,
-- include: engagement_measures
FROM (SELECT DISTINCT extract_date, country_code, video_id, views, likes FROM chart_facts)
GROUP BY country_code, week
