WITH days AS (
    SELECT video_id, field, extract_date, min(text) AS text
    FROM (SELECT video_id, extract_date, unnest(['title', 'description', 'category_id']) AS field,
                 unnest([title, description, category_id]) AS text
          FROM chart_facts)
    WHERE video_id IS NOT NULL AND text IS NOT NULL GROUP BY ALL
)
SELECT video_id, field, extract_date AS changed_on, lag(extract_date) OVER history AS previous_date,
       lag(text) OVER history AS old_value, text AS new_value
FROM days
WINDOW history AS (PARTITION BY video_id, field ORDER BY extract_date)
QUALIFY old_value <> new_value
