SELECT channel_name,
-- include: engagement_measures
    , count(channel_name) AS total_videos_in_trends
FROM chart_facts GROUP BY channel_name
