WITH expected AS (
    SELECT DISTINCT country_code,
           unnest((SELECT generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)
                   FROM chart_facts))::DATE AS extract_date
    FROM chart_countries WHERE trim(country_code, ' ') <> ''
), missing AS (
    SELECT *, extract_date - (row_number() OVER (PARTITION BY country_code ORDER BY extract_date))::INT AS spell
    FROM expected ANTI JOIN chart_facts USING (country_code, extract_date)
)
SELECT country_code, min(extract_date) AS gap_start, max(extract_date) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY country_code, spell
