    -- Fragment: totals and half-up means of views and likes, in whole-number arithmetic.
    coalesce(sum(views), 0)::BIGINT AS total_views,
    coalesce(sign(sum(views)) * ((200 * abs(sum(views)) + count(views)) // (2 * count(views))), 0)::DOUBLE
        / 100 AS views_on_average,
    coalesce(sum(likes), 0)::BIGINT AS total_likes,
    coalesce(sign(sum(likes)) * ((200 * abs(sum(likes)) + count(likes)) // (2 * count(likes))), 0)::DOUBLE
        / 100 AS likes_on_average
