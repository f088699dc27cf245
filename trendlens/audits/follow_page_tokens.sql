WITH RECURSIVE
-- include: walked_fetches
SELECT request_id, run_id, extract_date, country_code, page_no, len(items)::INT AS item_count,
       coalesce(sum(len(items)) OVER (
           PARTITION BY run_id, extract_date, country_code ORDER BY page_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS items_before
FROM walk
