WITH
-- include: tagged_facts
, counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM video_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.n AS videos_a, b.n AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 3
