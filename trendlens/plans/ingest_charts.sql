WITH RECURSIVE
-- include: walked_fetches
SELECT extract_date, country_code, extract_date || '/' || country_code || '.json' AS object_key, run_id,
       coalesce(len(items), 0) AS video_count,
       coalesce(array_to_string([coalesce(item ->> '$.id', '') FOR item IN items], ','), '') AS video_ids
FROM (
    SELECT DISTINCT country_code, unnest((SELECT list(DISTINCT extract_date) FROM chart_pages)) AS extract_date
    FROM chart_countries WHERE trim(country_code, ' ') <> ''
) LEFT JOIN latest_complete USING (extract_date, country_code)
