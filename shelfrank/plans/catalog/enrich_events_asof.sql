-- uses: interactions, product_periods
SELECT e.event_id, e.ts, e.user_id, e.product_id, e.event_type, e.weight,
    p.version, p.category, p.brand, p.price_cents, p.in_stock
FROM interactions e
LEFT JOIN product_periods p
    ON p.product_id = e.product_id AND p.valid_from <= e.ts AND e.ts < p.until
