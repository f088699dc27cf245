WITH stays AS (
    SELECT min(category_id) AS category_id, (max(extract_date) - min(extract_date) + 1)::INT AS days,
           max(extract_date) = max(max(extract_date)) OVER (PARTITION BY country_code) AS is_censored
    FROM chart_facts WHERE video_id IS NOT NULL
    GROUP BY country_code, video_id
    QUALIFY min(extract_date) > min(min(extract_date)) OVER (PARTITION BY country_code)
), counts AS (
    SELECT category_id, days,
           (SELECT count(*) FROM stays o
            WHERE o.category_id IS NOT DISTINCT FROM s.category_id AND o.days >= s.days) AS at_risk,
           count(*) FILTER (NOT is_censored) AS exits, count(*) FILTER (is_censored) AS censored
    FROM stays s GROUP BY category_id, days
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY category_id ORDER BY days) AS survival FROM counts
