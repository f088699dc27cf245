SELECT extract_date, country_code, video_id, views, likes, comment, count(*) OVER copies AS copies
FROM chart_facts WHERE video_id IS NOT NULL
WINDOW copies AS (PARTITION BY extract_date, country_code, video_id)
QUALIFY row_number() OVER (
    PARTITION BY extract_date, country_code, video_id
    ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, comment DESC NULLS LAST) = 1
