SELECT 'channel' AS summary, channel_name AS group_name,
-- include: engagement_measures
    , count(channel_name) AS total_videos_in_trends
FROM chart_facts GROUP BY channel_name
UNION ALL
SELECT 'country', country_code,
-- include: engagement_measures
    , NULL
FROM chart_facts GROUP BY country_code
