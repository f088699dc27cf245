WITH
-- include: video_arrivals
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS shared_videos,
       count(*) FILTER (a.arrival < b.arrival) AS a_first, count(*) FILTER (a.arrival > b.arrival) AS b_first,
       count(*) FILTER (a.arrival = b.arrival) AS same_day, avg(b.arrival - a.arrival) AS mean_lag_days
FROM arrivals a JOIN arrivals b ON a.video_id = b.video_id AND a.country_code < b.country_code
GROUP BY ALL HAVING count(*) >= 5
