-- Fragment: the snapshots with a typed date, and their videos with typed values.
snapshots AS (
    SELECT object_key, written_at, country_code, videos,
           CASE WHEN regexp_full_match(extract_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(extract_date AS DATE) END AS extract_date
    FROM chart_snapshots
), entries AS (
    SELECT * EXCLUDE (counters, parts, units),
           counters[1] AS views, counters[2] AS likes, counters[3] AS comment,
           parts[1] || ':' || parts[2] || CASE parts[3] WHEN '00' THEN '' ELSE ':' || parts[3] END AS label,
           CASE WHEN regexp_full_match(video.duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
                 AND video.duration[-1] NOT IN ('P', 'T')
                THEN try_cast(units[1] * 86400 + units[2] * 3600 + units[3] * 60 + units[4] AS BIGINT)
           END AS seconds,
           CASE WHEN regexp_full_match(video.publish_time,
                    '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
                THEN timezone('UTC', try_cast(regexp_replace(video.publish_time,
                                                  '(:\d\d(\.\d+)?)(Z|[+-].*)$', '\1') AS TIMESTAMP))
                     - to_minutes(coalesce(
                           try_cast(regexp_extract(video.publish_time, ':[\d.]+([+-])', 1) || '1' AS INT)
                           * (60 * try_cast(regexp_extract(video.publish_time, ':[\d.]+[+-](\d\d)', 1) AS INT)
                              + ('0' || regexp_extract(video.publish_time, ':[\d.]+[+-]\d\d:?(\d\d)', 1))::INT),
                           0))
           END AS publish_time
    FROM (
        SELECT *,
               [try_cast(regexp_extract(text, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)
                FOR text IN [video."view", video."like", video.comment]] AS counters,
               [try_cast('0' || regexp_extract(video.duration, '(\d+)' || unit, 1) AS HUGEINT)
                FOR unit IN ['D', 'H', 'M', 'S']] AS units,
               regexp_split_to_array(replace(coalesce(video.duration, ''), 'PT', ''), '[HMS:]') AS tokens,
               [lpad(token, 2, '0')
                FOR token IN CASE len(tokens) WHEN 1 THEN ['0', '0'] WHEN 2 THEN ['0'] ELSE [] END || tokens
               ] AS parts
        FROM (
            SELECT object_key, country_code, extract_date,
                   unnest(videos) AS video, generate_subscripts(videos, 1)::INT AS position
            FROM snapshots
        )
    )
)
