WITH lists AS (
    SELECT video_id, unnest(['allowed_regions', 'blocked_regions', 'tags']) AS list_name,
           unnest([allowed_regions, blocked_regions, tags]) AS text
    FROM warehouse_videos
), decoded AS (
    SELECT *, (CASE WHEN json_valid(text) THEN text::JSON END) ->> '$[*]' AS elements FROM lists
)
SELECT video_id, list_name, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS value
FROM decoded
