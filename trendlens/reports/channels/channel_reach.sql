WITH rows AS (
    SELECT * FROM chart_facts WHERE channel_id IS NOT NULL AND video_id IS NOT NULL
), peaks AS (
    SELECT channel_id, coalesce(sum(views), 0)::BIGINT AS unique_views,
           coalesce(sum(likes), 0)::BIGINT AS unique_likes
    FROM (SELECT channel_id, max(views) AS views, max(likes) AS likes FROM rows GROUP BY channel_id, video_id)
    GROUP BY channel_id
), counts AS (
    SELECT channel_id,
           first(channel_name ORDER BY extract_date DESC, channel_name)
               FILTER (channel_name IS NOT NULL) AS channel_name,
           count(DISTINCT video_id) AS videos, count(DISTINCT country_code) AS countries,
           count(DISTINCT extract_date) AS chart_days,
           count(DISTINCT (video_id, country_code, extract_date)) AS appearances
    FROM rows GROUP BY channel_id
)
SELECT * FROM counts JOIN peaks USING (channel_id)
