-- uses: on_time_interactions, product_neighbours, trending_products, product_offers
WITH clocks AS (
    SELECT user_id, max(ts) + INTERVAL 1 MICROSECOND AS as_of FROM on_time_interactions GROUP BY ALL
), offered AS (
    SELECT user_id, as_of, neighbour_id AS product_id, 'cooccurrence' AS reason,
        sum(weight * shared_sessions)::BIGINT AS score
    FROM on_time_interactions JOIN clocks USING (user_id) JOIN product_neighbours USING (product_id)
    WHERE ts >= as_of - INTERVAL 2 DAY
    GROUP BY user_id, as_of, neighbour_id
    UNION ALL
    SELECT user_id, as_of, product_id, 'trending', score FROM clocks, trending_products
), unbought AS (
    SELECT * FROM offered
    ANTI JOIN (FROM on_time_interactions WHERE event_type = 'purchase') USING (user_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY reason) = 1
), ranked AS (
    SELECT c.*, p.ts, p.price_cents,
        row_number()
            OVER (PARTITION BY user_id ORDER BY reason, score DESC, c.product_id)::INT AS rank
    FROM unbought c
    JOIN product_periods p
        ON p.product_id = c.product_id AND p.valid_from <= as_of AND as_of < p.until
    WHERE p.in_stock
    QUALIFY rank <= 5
)
SELECT user_id, as_of, rank, r.product_id, score, reason, r.price_cents, o.rule_id,
    coalesce(o.offer_cents, r.price_cents) AS final_price_cents
FROM ranked r
LEFT JOIN product_offers o
    ON o.product_id = r.product_id AND o.ts = r.ts
    AND o.active_from <= as_of AND as_of < o.active_to
QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY o.precedence) = 1
