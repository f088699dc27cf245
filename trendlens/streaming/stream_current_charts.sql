WITH
-- include: snapshot_entries
SELECT country_code, position, extract_date, video.video_id, video.title, video.channel_name
FROM entries
JOIN (SELECT object_key, written_at FROM snapshots) USING (object_key)
WHERE extract_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY country_code ORDER BY extract_date DESC, written_at DESC, object_key DESC) = 1
