WITH RECURSIVE
-- include: walked_fetches
SELECT run_id, extract_date, country_code, good_pages AS pages, len(items) AS video_count,
       coalesce(array_to_string([coalesce(item ->> '$.id', '') FOR item IN items], ','), '') AS video_ids,
       completed_at
FROM walks WHERE outcome = 'complete'
