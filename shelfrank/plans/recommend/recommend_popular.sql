-- uses: trending_products, catalog_snapshot
WITH offered AS (
    SELECT user_id, product_id, score
    FROM (SELECT DISTINCT user_id FROM past_interactions), trending_products
)
SELECT user_id, TIMESTAMP '2024-01-28' AS as_of,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank,
    product_id, score, 'trending' AS reason
FROM offered
ANTI JOIN (FROM past_interactions WHERE event_type = 'purchase') USING (user_id, product_id)
SEMI JOIN (FROM catalog_snapshot WHERE in_stock) USING (product_id)
QUALIFY rank <= 5
