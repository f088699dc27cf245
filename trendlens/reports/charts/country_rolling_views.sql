WITH charts AS (
    SELECT country_code, extract_date AS day, coalesce(sum(views), 0)::BIGINT AS views
    FROM (SELECT country_code, extract_date, max(views) AS views
          FROM chart_facts WHERE video_id IS NOT NULL GROUP BY country_code, extract_date, video_id)
    GROUP BY ALL
), days AS (
    SELECT country_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM charts GROUP BY country_code
)
SELECT d.country_code, d.day, max(views) FILTER (c.day = d.day) AS chart_views,
       (count(*) FILTER (c.day > d.day - 7))::INT AS days_in_window,
       avg(views) FILTER (c.day > d.day - 7) AS average_7d,
       chart_views / nullif(max(views) FILTER (c.day = d.day - 7), 0) AS week_ratio
FROM days d LEFT JOIN charts c ON c.country_code = d.country_code AND c.day BETWEEN d.day - 7 AND d.day
GROUP BY d.country_code, d.day
