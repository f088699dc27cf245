WITH numbered AS (
    SELECT DISTINCT country_code, video_id, extract_date,
           dense_rank() OVER (PARTITION BY country_code ORDER BY extract_date) AS chart_no,
           max(extract_date) OVER (PARTITION BY country_code) AS last_chart
    FROM chart_facts
), marked AS (
    SELECT *, chart_no - 1 IS DISTINCT FROM
              lag(chart_no) OVER (PARTITION BY country_code, video_id ORDER BY chart_no) AS is_start
    FROM numbered WHERE video_id IS NOT NULL
), grouped AS (
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY country_code, video_id ORDER BY chart_no))::INT AS streak_no
    FROM marked
)
SELECT country_code, video_id, streak_no, min(extract_date) AS start_date, max(extract_date) AS end_date,
       count(*) AS chart_days, max(extract_date) = max(last_chart) AS ongoing
FROM grouped GROUP BY ALL
