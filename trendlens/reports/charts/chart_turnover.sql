WITH charts AS (
    SELECT country_code, extract_date, list(DISTINCT video_id) AS ids
    FROM chart_facts WHERE video_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, lag(extract_date) OVER earlier AS previous_date,
           coalesce(lag(ids) OVER earlier, []) AS previous_ids,
           coalesce(flatten(list(ids) OVER earlier), []) AS earlier_ids
    FROM charts
    WINDOW earlier AS (
        PARTITION BY country_code ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT country_code, extract_date, previous_date, len(ids) AS videos,
       len(list_intersect(ids, previous_ids)) AS stayed,
       len([id FOR id IN ids IF NOT list_contains(earlier_ids, id)]) AS debuts,
       videos - stayed - debuts AS comebacks,
       len([id FOR id IN previous_ids IF NOT list_contains(ids, id)]) AS exits
FROM compared
