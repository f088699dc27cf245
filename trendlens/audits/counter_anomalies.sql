WITH days AS (
    SELECT video_id, extract_date, max(views) AS highest, min(views) AS lowest, max(likes) AS likes,
           lag(max(views)) OVER (PARTITION BY video_id ORDER BY extract_date) AS previous
    FROM chart_facts WHERE video_id IS NOT NULL AND views IS NOT NULL
    GROUP BY video_id, extract_date
)
SELECT video_id, extract_date, highest AS views, 'disagrees' AS finding, lowest AS compared_with
FROM days WHERE 10 * lowest::HUGEINT < 9 * highest::HUGEINT
UNION ALL
SELECT video_id, extract_date, highest, 'fell', previous FROM days WHERE previous > highest
UNION ALL
SELECT video_id, extract_date, highest, 'below_likes', likes FROM days WHERE likes > highest
