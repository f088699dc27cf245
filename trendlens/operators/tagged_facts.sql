-- Fragment: each fact with a video once per cleaned tag, and every video's set of tags.
tagged AS (
    SELECT * FROM (
        SELECT video_id, channel_id, country_code, extract_date, lower(trim(unnest(tags), ' ')) AS tag
        FROM chart_facts WHERE video_id IS NOT NULL
    ) WHERE tag <> ''
), video_tags AS (
    SELECT DISTINCT video_id, tag FROM tagged
)
