WITH resulting AS (
    SELECT video_id, false AS inserted, extract_date, country_code, views FROM warehouse_videos
    UNION ALL
    SELECT video_id, true, extract_date, country_code, views
    FROM chart_facts ANTI JOIN warehouse_videos USING (video_id)
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY extract_date, country_code, views NULLS LAST) = 1
)
SELECT *, (SELECT count(*) FROM chart_facts f WHERE f.video_id = r.video_id) - inserted::INT AS rejected_rows
FROM resulting r
