WITH videos AS (
    SELECT timezone('UTC', min(publish_time)) AS published, max(views) AS views,
           count(DISTINCT extract_date) AS chart_days
    FROM chart_facts WHERE video_id IS NOT NULL GROUP BY video_id
), grid AS (
    SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168)
)
SELECT weekday, hour, count(published) AS videos, median(views::DOUBLE) AS median_views,
       avg(chart_days) AS mean_chart_days
FROM grid LEFT JOIN videos ON isodow(published) = weekday AND hour(published) = hour
GROUP BY ALL
