SELECT channel_name,
-- include: engagement_measures
    , count(channel_name) AS total_videos_in_trends,
    CASE (SELECT max(extract_date) FROM chart_facts)
        WHEN min(extract_date) THEN 'inserted' WHEN max(extract_date) THEN 'updated' ELSE 'kept'
    END AS action
FROM chart_facts GROUP BY channel_name
