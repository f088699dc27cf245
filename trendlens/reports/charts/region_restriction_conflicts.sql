SELECT video_id, country_code,
       CASE WHEN list_contains(blocked_regions, country_code) THEN 'blocked'
            WHEN NOT list_contains(allowed_regions, country_code) THEN 'not_allowed' END AS reason,
       count(DISTINCT extract_date) AS days, min(extract_date) AS first_date, max(extract_date) AS last_date
FROM chart_facts WHERE video_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
