WITH latest AS (
    SELECT video_id, title, category_id FROM chart_facts
    WHERE video_id IS NOT NULL AND title IS NOT NULL AND category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY extract_date DESC, title, category_id) = 1
), words AS (
    SELECT category_id, unnest(list_distinct(regexp_extract_all(lower(title), '\p{L}{2,}'))) AS word FROM latest
), counts AS (
    SELECT category_id, word, count(*) AS videos, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_videos
    FROM words GROUP BY category_id, word
)
SELECT category_id,
       (row_number() OVER (
           PARTITION BY category_id ORDER BY videos / all_videos DESC, videos DESC, word))::INT AS place,
       word, videos, all_videos,
       (videos / (SELECT count(*) FROM latest l WHERE l.category_id = c.category_id))
           / (all_videos / (SELECT count(*) FROM latest)) AS lift
FROM counts c WHERE videos >= 3
QUALIFY place <= 20
