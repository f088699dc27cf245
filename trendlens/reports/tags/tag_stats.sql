WITH
-- include: tagged_facts
, peaks AS (
    SELECT tag, coalesce(sum(views), 0)::BIGINT AS unique_views
    FROM video_tags JOIN (SELECT video_id, max(views) AS views FROM chart_facts GROUP BY ALL) USING (video_id)
    GROUP BY tag
)
SELECT tag, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
       count(DISTINCT country_code) AS countries, min(extract_date) AS first_date,
       max(extract_date) AS last_date, unique_views
FROM tagged JOIN peaks USING (tag) GROUP BY ALL
