WITH cells AS (
    UNPIVOT (
        SELECT extract_date, coalesce(to_json(COLUMNS(* EXCLUDE extract_date))::VARCHAR, 'null')
        FROM chart_facts
    ) ON COLUMNS(* EXCLUDE extract_date) INTO NAME column_name VALUE cell
)
SELECT extract_date, column_name, count(*) AS row_count, count(*) FILTER (cell = 'null') AS null_count,
       count(*) FILTER (cell IN ('""', '[]')) AS empty_count,
       count(DISTINCT cell) FILTER (cell <> 'null') AS distinct_count
FROM cells GROUP BY ALL
