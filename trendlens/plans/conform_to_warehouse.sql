SELECT video_id, title, views, country_code, extract_date,
       to_json(allowed_regions)::VARCHAR AS allowed_regions,
       to_json(blocked_regions)::VARCHAR AS blocked_regions,
       caption, category_id, channel_id, channel_name, comment, definition, description, image_dimension,
       NULL::BIGINT AS dislikes, video_duration, NULL::VARCHAR AS favorite, license_status, likes,
       NULL::VARCHAR AS live_status, local_description, local_title, publish_time,
       to_json(tags)::VARCHAR AS tags, thumbnail_height, thumbnail_url, thumbnail_width
FROM chart_facts
