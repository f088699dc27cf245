WITH
-- include: decoded_requests
SELECT request_id, item_no,
       item ->> '$.id' AS video_id,
       item ->> '$.snippet.publishedAt' AS publish_time,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.thumbnails.high.url' AS thumbnail_url,
       try_cast(item -> '$.snippet.thumbnails.high.width' AS BIGINT) AS thumbnail_width,
       try_cast(item -> '$.snippet.thumbnails.high.height' AS BIGINT) AS thumbnail_height,
       item ->> '$.snippet.channelTitle' AS channel_name,
       item ->> '$.snippet.tags' AS tags,
       item ->> '$.snippet.categoryId' AS category_id,
       item ->> '$.snippet.liveBroadcastContent' AS live_status,
       item ->> '$.snippet.localized.title' AS local_title,
       item ->> '$.snippet.localized.description' AS local_description,
       item ->> '$.contentDetails.duration' AS duration,
       item ->> '$.contentDetails.dimension' AS dimension,
       item ->> '$.contentDetails.definition' AS definition,
       item ->> '$.contentDetails.caption' AS caption,
       try_cast(item -> '$.contentDetails.licensedContent' AS BOOLEAN) AS license_status,
       item ->> '$.contentDetails.regionRestriction.allowed' AS allowed_region,
       item ->> '$.contentDetails.regionRestriction.blocked' AS blocked_region,
       item ->> '$.statistics.viewCount' AS "view",
       item ->> '$.statistics.likeCount' AS "like",
       item ->> '$.statistics.dislikeCount' AS dislike,
       item ->> '$.statistics.favoriteCount' AS favorite,
       item ->> '$.statistics.commentCount' AS comment
FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no FROM requests)
