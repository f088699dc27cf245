WITH
-- include: snapshot_entries
SELECT country_code, extract_date,
       to_json(video.allowed_region)::VARCHAR AS allowed_regions,
       to_json(video.blocked_region)::VARCHAR AS blocked_regions,
       video.caption, video.category_id, video.channel_id, video.channel_name, comment,
       video.definition, video.description, video.dimension AS image_dimension, label AS video_duration,
       video.license_status, likes, video.local_description, video.local_title, publish_time,
       to_json(video.tags)::VARCHAR AS tags,
       try_cast(video.thumbnail_height AS INT) AS thumbnail_height, video.thumbnail_url,
       try_cast(video.thumbnail_width AS INT) AS thumbnail_width, video.title, video.video_id, views
FROM entries
