WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS size
    FROM (SELECT DISTINCT country_code, video_id FROM chart_facts WHERE video_id IS NOT NULL)
), pairs AS (
    SELECT a.country_code, b.country_code AS other_country, count(*) AS shared_videos,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM entries a JOIN entries b ON a.video_id = b.video_id AND a.country_code <> b.country_code
    GROUP BY ALL
)
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY similarity DESC, other_country))::INT AS place,
       other_country, shared_videos, similarity
FROM pairs QUALIFY place <= 5
