WITH RECURSIVE
-- include: tagged_facts
, counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM video_tags
), links AS (
    SELECT a.tag, b.tag AS voter, count(*) AS weight
    FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.n, b.n
    HAVING weight >= 3 AND weight * (SELECT count(DISTINCT video_id) FROM video_tags) >= 3 * a.n * b.n
), votes AS (
    SELECT * FROM links UNION ALL SELECT tag, tag, max(weight) FROM links GROUP BY tag
), labels AS (
    SELECT DISTINCT tag, tag AS community, 0 AS pass FROM links
    UNION ALL
    SELECT v.tag, l.community, l.pass + 1
    FROM labels l JOIN votes v ON v.voter = l.tag
    WHERE l.pass < 10
    GROUP BY v.tag, l.community, l.pass
    QUALIFY row_number() OVER (PARTITION BY v.tag ORDER BY sum(weight) DESC, l.community) = 1
)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS community_size FROM labels WHERE pass = 10
