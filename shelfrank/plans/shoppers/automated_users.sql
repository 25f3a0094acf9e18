-- uses: shop_events
SELECT user_id, max(burst) AS peak_events, first(ts ORDER BY burst DESC, ts) AS peak_start,
    count(*) AS events, count(DISTINCT product_id) AS products
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS burst
    FROM shop_events
)
GROUP BY user_id
HAVING max(burst) >= 30
