SELECT 'video' AS key_name, video_id, NULL::DATE AS extract_date, NULL::VARCHAR AS country_code,
       count(*) AS row_count
FROM chart_facts GROUP BY video_id HAVING count(*) > 1 OR video_id IS NULL
UNION ALL
SELECT 'appearance', video_id, extract_date, country_code, count(*)
FROM chart_facts GROUP BY video_id, extract_date, country_code HAVING count(*) > 1 OR video_id IS NULL
