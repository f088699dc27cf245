WITH videos AS (
    SELECT video_id, min(category_id) AS category_id, max(views) AS views, max(likes) AS likes,
           max(likes) / max(views) AS like_rate
    FROM chart_facts WHERE video_id IS NOT NULL
    GROUP BY video_id HAVING max(views) > 0 AND max(likes) > 0
), centred AS (
    SELECT *, ln(like_rate) - median(ln(like_rate)) OVER (PARTITION BY category_id) AS deviation FROM videos
)
SELECT * EXCLUDE deviation,
       0.6745 * deviation / nullif(median(abs(deviation)) OVER (PARTITION BY category_id), 0) AS score
FROM centred QUALIFY abs(score) > 3.5
