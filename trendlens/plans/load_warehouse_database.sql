WITH
-- include: snapshot_entries
, dated AS (
    SELECT *, video.video_id AS video_id FROM entries WHERE extract_date IS NOT NULL
), resulting AS (
    SELECT video_id, false AS inserted, extract_date, country_code, title, views, dislikes FROM warehouse_videos
    UNION ALL
    SELECT video_id, true, extract_date, country_code, video.title, views, NULL
    FROM dated ANTI JOIN warehouse_videos USING (video_id)
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY extract_date, object_key, position) = 1
)
SELECT *, (SELECT count(*) FROM dated d WHERE d.video_id = r.video_id) - inserted::INT AS rejected_rows
FROM resulting r
