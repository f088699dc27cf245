WITH
-- include: decoded_requests
, objects AS (
    SELECT *, count(*) OVER (PARTITION BY extract_date) AS all_items
    FROM (SELECT extract_date, unnest(items) AS item FROM requests)
    WHERE json_type(item) = 'OBJECT'
)
SELECT extract_date, member.fullkey[3:] AS path,
       CASE WHEN member.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(member.type)
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS items, count(*) / max(all_items) AS share
FROM objects, json_tree(item) AS member
WHERE member.fullkey <> '$' AND NOT contains(member.fullkey, '[')
GROUP BY 1, 2, 3
