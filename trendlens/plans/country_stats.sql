WITH summary AS (
    SELECT country_code,
-- include: engagement_measures
    FROM chart_facts GROUP BY country_code
)
SELECT *, row_number() OVER (ORDER BY total_views, views_on_average, total_likes, likes_on_average,
                                      country_code) AS position
FROM summary
