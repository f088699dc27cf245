SELECT extract_date, country_code,
       (row_number() OVER (PARTITION BY extract_date, country_code ORDER BY max(views) DESC, video_id))::INT AS place,
       video_id, min(title) AS title, max(views) AS views
FROM chart_facts WHERE video_id IS NOT NULL AND views IS NOT NULL
GROUP BY extract_date, country_code, video_id
QUALIFY place <= 5
