-- uses: session_events
SELECT from_product, to_product, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM (
    SELECT lag(product_id)
        OVER (PARTITION BY user_id, session_no ORDER BY ts, event_id) AS from_product,
        product_id AS to_product
    FROM session_events
)
WHERE from_product <> to_product
GROUP BY from_product, to_product
