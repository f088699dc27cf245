WITH RECURSIVE
-- include: walked_fetches
, fetched AS (
    SELECT * FROM latest_complete
    WHERE country_code IN (SELECT country_code FROM chart_countries WHERE trim(country_code, ' ') <> '')
), fetched_videos AS (
    SELECT item ->> '$.snippet.channelTitle' AS channel_name,
           [try_cast(regexp_extract(text, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)
            FOR text IN item ->> ['$.statistics.viewCount', '$.statistics.likeCount']] AS counters
    FROM (SELECT unnest(items) AS item FROM fetched)
), facts AS (
    SELECT channel_name, views, likes FROM chart_facts ANTI JOIN fetched USING (extract_date, country_code)
    UNION ALL
    SELECT channel_name, counters[1], counters[2] FROM fetched_videos
)
SELECT channel_name,
-- include: engagement_measures
    , count(channel_name) AS total_videos_in_trends
FROM facts GROUP BY channel_name
