WITH days AS (
    SELECT channel_id, extract_date, min(channel_name) AS channel_name
    FROM chart_facts WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM days
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY channel_id ORDER BY extract_date)
), versions AS (
    SELECT channel_id, (row_number() OVER history)::INT AS version, channel_name, extract_date AS valid_from,
           lead(extract_date) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY channel_id ORDER BY extract_date)
)
SELECT *, valid_to IS NULL AS is_current,
       (SELECT count(*) FROM days d
        WHERE d.channel_id = v.channel_id AND d.extract_date >= valid_from
          AND d.extract_date < coalesce(valid_to, 'infinity')) AS days_seen
FROM versions v
