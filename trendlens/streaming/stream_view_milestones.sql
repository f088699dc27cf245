WITH days AS (
    SELECT video_id, extract_date, max(views) AS views,
           min(extract_date) OVER (PARTITION BY video_id) AS first_date
    FROM chart_facts WHERE video_id IS NOT NULL AND views IS NOT NULL
    GROUP BY video_id, extract_date
)
SELECT video_id, milestone, min(extract_date) AS reached_on, arg_min(views, extract_date) AS views,
       min(extract_date - first_date)::INT AS days_to_reach
FROM (SELECT *, unnest([100000, 1000000, 10000000, 100000000])::BIGINT AS milestone FROM days)
WHERE views >= milestone
GROUP BY video_id, milestone
