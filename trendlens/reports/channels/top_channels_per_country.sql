WITH channels AS (
    SELECT country_code, date_trunc('month', extract_date)::DATE AS month, channel_id,
           count(DISTINCT (extract_date, video_id)) AS appearances, count(DISTINCT video_id) AS videos
    FROM chart_facts WHERE channel_id IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL
)
SELECT country_code, month,
       (row_number() OVER (
           PARTITION BY country_code, month ORDER BY appearances DESC, videos DESC, channel_id))::INT AS place,
       channel_id, appearances, videos,
       appearances / sum(appearances) OVER (PARTITION BY country_code, month) AS share
FROM channels QUALIFY place <= 10
