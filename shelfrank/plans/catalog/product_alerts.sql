-- uses: interactions, product_periods
WITH steps AS (
    SELECT n.product_id, n.valid_from AS alert_ts, n.price_cents,
        o.price_cents AS old_cents, o.in_stock AS was_in_stock
    FROM product_periods n
    JOIN product_periods o ON o.product_id = n.product_id AND o.valid_to = n.valid_from
    WHERE n.in_stock
), news AS (
    SELECT *, 'price_drop' AS kind FROM steps
    WHERE old_cents > 0 AND price_cents::HUGEINT * 10 <= old_cents::HUGEINT * 9
    UNION ALL
    SELECT *, 'back_in_stock' FROM steps WHERE NOT was_in_stock
)
SELECT e.user_id, n.product_id, n.kind, n.alert_ts, n.price_cents
FROM news n
JOIN interactions e
    ON e.product_id = n.product_id AND e.event_type <> 'purchase'
    AND e.ts >= n.alert_ts - INTERVAL 7 DAY AND e.ts < n.alert_ts
ANTI JOIN (FROM interactions WHERE event_type = 'purchase') p
    ON p.user_id = e.user_id AND p.product_id = n.product_id AND p.ts < n.alert_ts
QUALIFY row_number() OVER (PARTITION BY e.user_id, n.product_id, n.kind ORDER BY n.alert_ts) = 1
