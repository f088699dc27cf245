WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY channel_id) AS cohort_week, max(week) OVER () AS last_week
    FROM (SELECT DISTINCT channel_id, date_trunc('week', extract_date)::DATE AS week
          FROM chart_facts WHERE channel_id IS NOT NULL)
), grid AS (
    SELECT cohort_week, unnest(generate_series(0, (max(last_week) - cohort_week) // 7))::INT AS weeks_later,
           count(DISTINCT channel_id) AS cohort_size
    FROM active GROUP BY cohort_week
)
SELECT g.cohort_week, weeks_later, cohort_size, count(channel_id) AS active_channels,
       count(channel_id) / cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * weeks_later
GROUP BY 1, 2, 3
