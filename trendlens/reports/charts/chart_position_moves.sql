WITH
-- include: snapshot_entries
, today AS (
    SELECT extract_date, country_code, video.video_id, min(position) AS position FROM entries GROUP BY ALL
), day_before AS (
    SELECT extract_date + 1 AS extract_date, country_code, video_id, position AS previous_position FROM today
), compared AS (
    SELECT * FROM today FULL JOIN day_before USING (extract_date, country_code, video_id)
)
SELECT *, previous_position - position AS places_gained,
       CASE WHEN previous_position IS NULL THEN 'new' WHEN position IS NULL THEN 'dropped'
            WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down' ELSE 'same' END AS move
FROM compared
SEMI JOIN today USING (extract_date, country_code)
SEMI JOIN day_before USING (extract_date, country_code)
WHERE video_id IS NOT NULL
