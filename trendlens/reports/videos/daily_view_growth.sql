WITH days AS (
    SELECT video_id, extract_date, max(views) AS views
    FROM chart_facts WHERE video_id IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT d.*, p.extract_date AS previous_date, d.views - p.views AS gain,
       gain / (d.extract_date - p.extract_date) AS gain_per_day,
       CASE WHEN p.views > 0 THEN gain / p.views END AS growth
FROM days d ASOF LEFT JOIN days p ON d.video_id = p.video_id AND d.extract_date > p.extract_date
