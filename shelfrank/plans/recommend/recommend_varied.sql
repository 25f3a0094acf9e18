-- uses: candidate_pool, priced_catalog
WITH varied AS (
    SELECT c.* FROM candidate_pool c JOIN catalog_snapshot USING (product_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, category ORDER BY tier, score DESC, product_id
    ) <= 2
)
SELECT user_id, TIMESTAMP '2024-01-28' AS as_of,
    row_number() OVER (PARTITION BY user_id ORDER BY tier, score DESC, product_id)::INT AS rank,
    product_id, score, reason, price_cents, rule_id, final_price_cents
FROM varied JOIN priced_catalog USING (product_id)
QUALIFY rank <= 5
