-- uses: product_offers
WITH clock AS (
    SELECT max(ts) AS as_of FROM (SELECT ts FROM catalog_changes UNION ALL SELECT ts
        FROM rule_changes)
)
SELECT p.product_id, p.price_cents, o.rule_id,
    coalesce(o.offer_cents, p.price_cents) AS final_price_cents
FROM product_periods p
LEFT JOIN (FROM product_offers, clock WHERE active_from <= as_of AND as_of < active_to) o
    ON o.product_id = p.product_id AND o.version = p.version
WHERE p.valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY o.precedence) = 1
