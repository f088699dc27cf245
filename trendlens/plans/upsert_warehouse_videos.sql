WITH candidates AS (
    SELECT * FROM chart_facts WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY extract_date DESC, views DESC NULLS LAST, likes DESC NULLS LAST, country_code,
                 title NULLS LAST) = 1
), changed AS (
    SELECT c.video_id, CASE WHEN w.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           c.extract_date, c.country_code, c.title, c.views, c.likes, w.dislikes
    FROM candidates c LEFT JOIN warehouse_videos w ON w.video_id = c.video_id
    WHERE w.extract_date IS NULL OR w.extract_date < c.extract_date
)
SELECT * FROM changed
UNION ALL
SELECT video_id, 'kept', extract_date, country_code, title, views, likes, dislikes
FROM warehouse_videos ANTI JOIN changed USING (video_id)
