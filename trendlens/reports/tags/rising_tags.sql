WITH
-- include: tagged_facts
, weekly AS (
    SELECT date_trunc('week', extract_date)::DATE AS week, tag, count(DISTINCT video_id) AS videos
    FROM tagged GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.videos, 0) AS previous_videos, w.videos - coalesce(p.videos, 0) AS gain
    FROM weekly w LEFT JOIN weekly p ON p.tag = w.tag AND p.week = w.week - 7
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, tag))::INT AS place,
       tag, videos, previous_videos, gain
FROM gains
WHERE gain > 0 AND week > (SELECT date_trunc('week', min(extract_date)) FROM chart_facts)
QUALIFY place <= 20
