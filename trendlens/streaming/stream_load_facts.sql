WITH
-- include: snapshot_entries
SELECT extract_date, country_code, video.video_id, video.channel_name, views, likes, comment FROM entries
