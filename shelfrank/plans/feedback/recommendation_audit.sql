-- uses: showings, shop_events, product_periods
WITH checked AS (
    SELECT s.user_id, s.batch_id, s.rank, s.product_id,
        p.version IS NULL AS not_live,
        p.version IS NOT NULL AND p.in_stock IS NOT TRUE AS out_of_stock,
        p.version IS NOT NULL AND p.price_cents IS DISTINCT FROM s.price_cents AS stale_price,
        EXISTS (
            FROM shop_events e
            WHERE e.event_type = 'purchase' AND e.user_id = s.user_id
                AND e.product_id = s.product_id AND e.ts < s.as_of
        ) AS already_bought
    FROM showings s
    LEFT JOIN product_periods p
        ON p.product_id = s.product_id AND p.valid_from <= s.as_of AND s.as_of < p.until
)
SELECT user_id, batch_id, rank, fault, product_id
FROM checked UNPIVOT (applies FOR fault IN (not_live, out_of_stock, stale_price, already_bought))
WHERE applies
