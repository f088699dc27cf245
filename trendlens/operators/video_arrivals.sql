-- Fragment: each video's first date per country, without the videos of the table's first date.
arrivals AS (
    SELECT video_id, country_code, min(extract_date) AS arrival
    FROM chart_facts WHERE video_id IS NOT NULL
    GROUP BY video_id, country_code
    QUALIFY min(arrival) OVER (PARTITION BY video_id) > (SELECT min(extract_date) FROM chart_facts)
)
