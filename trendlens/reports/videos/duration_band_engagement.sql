WITH
-- include: snapshot_entries
, latest AS (
    SELECT * FROM entries WHERE video.video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video.video_id ORDER BY object_key DESC, position) = 1
)
SELECT video.category_id,
       CASE WHEN seconds = 0 THEN 'zero' WHEN seconds <= 60 THEN 'short' WHEN seconds <= 1200 THEN 'medium'
            WHEN seconds > 1200 THEN 'long' ELSE 'unknown' END AS band,
       count(*) AS videos, avg(views) AS mean_views,
       sum(likes) FILTER (views > 0) / sum(views) FILTER (views > 0 AND likes IS NOT NULL) AS like_rate
FROM latest GROUP BY 1, 2
