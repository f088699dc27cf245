SELECT extract_date, country_code, count(*) AS fact_rows, coalesce(sum(views), 0)::BIGINT AS total_views,
       count(*) - count(likes) AS null_likes, count(*) - count(tags) AS null_tag_lists,
       coalesce(sum(len(tags)), 0)::BIGINT AS tag_count,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
       max(publish_time) AS last_publish_time
FROM chart_facts GROUP BY ALL
