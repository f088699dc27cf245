WITH
-- include: snapshot_entries
, checked AS (
    SELECT object_key, position, video.video_id, [
        CASE WHEN coalesce(video.video_id, '') = '' THEN 'missing_id' END,
        CASE WHEN video.video_id <> ''
              AND position > min(position) OVER (PARTITION BY object_key, video.video_id) THEN 'repeated_id' END,
        CASE WHEN video."view" IS NOT NULL AND views IS NULL THEN 'bad_view' END,
        CASE WHEN video."like" IS NOT NULL AND likes IS NULL THEN 'bad_like' END,
        CASE WHEN video.comment IS NOT NULL AND comment IS NULL THEN 'bad_comment' END,
        CASE WHEN video.publish_time IS NOT NULL AND publish_time IS NULL THEN 'bad_publish_time' END,
        CASE WHEN video.thumbnail_width NOT BETWEEN -2147483648 AND 2147483647
               OR video.thumbnail_height NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_thumbnail' END,
        CASE WHEN extract_date IS NULL THEN 'bad_date' END
    ] AS rules
    FROM entries
)
SELECT * FROM (SELECT object_key, position, unnest(rules) AS rule, video_id FROM checked)
WHERE rule IS NOT NULL
