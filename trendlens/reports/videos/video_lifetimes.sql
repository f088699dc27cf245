WITH rows AS (
    SELECT *, count(DISTINCT country_code) OVER (PARTITION BY video_id, extract_date) AS width
    FROM chart_facts WHERE video_id IS NOT NULL
)
SELECT video_id, min(extract_date) AS first_date, max(extract_date) AS last_date,
       count(DISTINCT extract_date) AS chart_days, count(DISTINCT country_code) AS countries,
       count(DISTINCT (extract_date, country_code)) AS appearances,
       first(country_code ORDER BY extract_date, country_code) AS first_country,
       first(extract_date ORDER BY width DESC, extract_date) AS widest_date, max(width) AS widest_countries,
       max(views) AS peak_views, max(likes) AS peak_likes
FROM rows GROUP BY video_id
