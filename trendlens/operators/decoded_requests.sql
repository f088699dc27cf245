-- Fragment: the distinct requests, each with its items if it is a good page.
requests AS (
    SELECT *, CASE WHEN json_type(page, '$.items') = 'ARRAY' THEN page -> '$.items[*]' END AS items
    FROM (
        SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS page
        FROM chart_pages
    )
)
