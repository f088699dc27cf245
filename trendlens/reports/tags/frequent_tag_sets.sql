WITH RECURSIVE
-- include: tagged_facts
, totals AS (
    SELECT count(DISTINCT video_id) AS n FROM video_tags
), holdings AS (
    SELECT video_id, [tag] AS tags FROM video_tags
    UNION ALL
    SELECT h.video_id, list_append(h.tags, t.tag)
    FROM holdings h JOIN video_tags t ON t.video_id = h.video_id AND t.tag > h.tags[-1]
    QUALIFY count(*) OVER (PARTITION BY h.tags, t.tag) >= (SELECT greatest(3, n / 1000) FROM totals)
)
SELECT to_json(holdings.tags)::VARCHAR AS tags, len(holdings.tags)::INT AS size, count(*) AS videos,
       count(*) / (SELECT n FROM totals) AS support
FROM holdings WHERE len(holdings.tags) > 1 GROUP BY holdings.tags
