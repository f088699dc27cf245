WITH channels AS (
    SELECT country_code, channel_id, count(DISTINCT (extract_date, video_id)) AS n
    FROM chart_facts WHERE channel_id IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, sum(n) OVER (PARTITION BY country_code) AS total,
           sum(n) OVER (PARTITION BY country_code ORDER BY n DESC, channel_id) - n AS held_before,
           (SELECT sum(abs(o.n - c.n)) FROM channels o WHERE o.country_code = c.country_code) AS differences
    FROM channels c
)
SELECT country_code, count(*) AS channels, sum(n)::BIGINT AS appearances, max(n / total) AS top_share,
       sum((n / total) ** 2) AS herfindahl, sum(differences) / (2 * count(*) * sum(n)) AS gini,
       count(*) FILTER (2 * held_before < total) AS channels_for_half
FROM placed GROUP BY country_code
