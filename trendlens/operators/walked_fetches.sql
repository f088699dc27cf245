-- Fragment: the pages that each fetch reaches, and the outcome of every fetch.
-- include: decoded_requests
, first_requests AS (
    SELECT run_id, extract_date, country_code, page_token, request_id, fetched_at, http_status, items,
           CASE WHEN items IS NOT NULL THEN nullif(page ->> '$.nextPageToken', '') END AS next_token
    FROM requests
    QUALIFY request_id = min(request_id) OVER (PARTITION BY run_id, extract_date, country_code, page_token)
), walk AS (
    SELECT *, 0 AS page_no, []::VARCHAR[] AS visited FROM first_requests WHERE page_token IS NULL
    UNION ALL
    SELECT r.*, w.page_no + 1, list_append(w.visited, r.page_token)
    FROM walk w JOIN first_requests r
      ON (r.run_id, r.extract_date, r.country_code) = (w.run_id, w.extract_date, w.country_code)
     AND r.page_token = w.next_token
    WHERE NOT list_contains(w.visited, r.page_token)
), walks AS (
    SELECT run_id, extract_date, country_code,
           arg_max(CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
                        WHEN items IS NULL THEN 'bad_body'
                        WHEN next_token IS NULL THEN 'complete'
                        WHEN list_contains(visited, next_token) THEN 'loop'
                        ELSE 'missing_page' END, page_no) AS outcome,
           count(items)::INT AS good_pages,
           flatten(list(items ORDER BY page_no)) AS items,
           max(fetched_at) AS completed_at
    FROM walk GROUP BY ALL
), latest_complete AS (
    SELECT * FROM walks WHERE outcome = 'complete'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY extract_date, country_code)
)
