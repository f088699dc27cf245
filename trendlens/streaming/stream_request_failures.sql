SELECT to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       count(*) FILTER (http_status IN (403, 429)) AS refused,
       failures / requests AS failure_rate, failures * 10 > requests AS alert
FROM (SELECT DISTINCT request_id, fetched_at, http_status FROM chart_pages)
GROUP BY window_start
