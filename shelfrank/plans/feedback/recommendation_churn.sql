WITH lists AS (
    SELECT user_id, batch_id, list(DISTINCT product_id) AS items
        FROM recommendation_log GROUP BY ALL
), linked AS (
    SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(items) OVER w AS earlier
    FROM lists
    WINDOW w AS (PARTITION BY user_id ORDER BY batch_id)
)
SELECT user_id, batch_id, previous_batch_id,
    len(list_intersect(items, coalesce(earlier, []))) AS kept,
    len(items) - kept AS added,
    coalesce(len(earlier), 0) - kept AS dropped,
    kept / (len(items) + len(earlier) - kept) AS jaccard
FROM linked
