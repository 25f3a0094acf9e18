-- uses: showings, past_interactions, priced_catalog
WITH last_lists AS (
    SELECT user_id, rank AS old_rank, product_id, score, reason
    FROM showings
    WHERE as_of <= TIMESTAMP '2024-01-28'
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY user_id)
)
SELECT user_id, TIMESTAMP '2024-01-28' AS as_of,
    row_number() OVER (PARTITION BY user_id ORDER BY old_rank)::INT AS rank,
    product_id, score, reason, price_cents, rule_id, final_price_cents
FROM last_lists
JOIN priced_catalog USING (product_id)
ANTI JOIN (FROM past_interactions WHERE event_type = 'purchase') USING (user_id, product_id)
SEMI JOIN (FROM catalog_snapshot WHERE in_stock) USING (product_id)
