-- uses: catalog_snapshot, product_offers
SELECT c.product_id, c.price_cents, o.rule_id,
    coalesce(o.offer_cents, c.price_cents) AS final_price_cents
FROM catalog_snapshot c
LEFT JOIN product_offers o
    ON o.product_id = c.product_id AND o.ts = c.ts
    AND o.active_from <= TIMESTAMP '2024-01-28' AND TIMESTAMP '2024-01-28' < o.active_to
QUALIFY row_number() OVER (PARTITION BY c.product_id ORDER BY o.precedence) = 1
