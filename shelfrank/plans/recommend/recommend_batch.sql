-- uses: candidate_pool, priced_catalog
SELECT user_id, TIMESTAMP '2024-01-28' AS as_of,
    row_number() OVER (PARTITION BY user_id ORDER BY tier, score DESC, product_id)::INT AS rank,
    product_id, score, reason, price_cents, rule_id, final_price_cents
FROM candidate_pool JOIN priced_catalog USING (product_id)
QUALIFY rank <= 5
