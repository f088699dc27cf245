SELECT video_id, channel_name, title, fact_rows, countries, first_date, last_date, peak_views
FROM (
    SELECT * EXCLUDE (country_code, extract_date, views, likes, comment),
           count(*) AS fact_rows, count(DISTINCT country_code) AS countries,
           min(extract_date) AS first_date, max(extract_date) AS last_date, max(views) AS peak_views
    FROM chart_facts GROUP BY ALL
)
