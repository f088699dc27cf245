WITH waits AS (
    SELECT country_code,
           (epoch_us(min(extract_date) + INTERVAL 20 HOUR) - epoch_us(min(publish_time))) / 3600e6 AS wait
    FROM chart_facts WHERE video_id IS NOT NULL GROUP BY country_code, video_id
)
SELECT country_code, count(*) AS videos, count(*) FILTER (wait < 0) AS before_release,
       count(*) FILTER (wait >= 0 AND wait < 24) AS within_day,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits WHERE wait IS NOT NULL GROUP BY country_code
