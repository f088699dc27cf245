WITH appearances AS (
    SELECT country_code, date_trunc('week', extract_date)::DATE AS week, min(category_id) AS category_id
    FROM chart_facts WHERE video_id IS NOT NULL GROUP BY extract_date, country_code, video_id
), shares AS (
    SELECT country_code, week, category_id, count(*) AS appearances,
           count(*) / sum(count(*)) OVER (PARTITION BY country_code, week) AS share
    FROM appearances GROUP BY country_code, week, category_id
)
SELECT *, (SELECT sum(CASE WHEN p.category_id IS NOT DISTINCT FROM s.category_id THEN p.share ELSE 0 END)
           FROM shares p WHERE p.country_code = s.country_code AND p.week = s.week - 7) AS previous_share
FROM shares s
