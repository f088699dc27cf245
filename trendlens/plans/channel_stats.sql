WITH summary AS (
    SELECT channel_name,
-- include: engagement_measures
    , count(channel_name) AS total_videos_in_trends
    FROM chart_facts GROUP BY channel_name
)
SELECT *, row_number() OVER (ORDER BY total_views, views_on_average, total_likes, likes_on_average,
                                      total_videos_in_trends, channel_name NULLS FIRST) AS position
FROM summary
