-- uses: user_affinity, product_neighbours, trending_products, catalog_snapshot
WITH offered AS (
    SELECT user_id, neighbour_id AS product_id, 0 AS tier, 'cooccurrence' AS reason,
        sum(affinity * shared_sessions)::BIGINT AS score
    FROM user_affinity JOIN product_neighbours USING (product_id)
    GROUP BY user_id, neighbour_id
    UNION ALL
    SELECT user_id, product_id, 1, 'trending', score
    FROM (SELECT DISTINCT user_id FROM past_interactions), trending_products
)
SELECT * FROM offered
ANTI JOIN (FROM past_interactions WHERE event_type = 'purchase') USING (user_id, product_id)
SEMI JOIN (FROM catalog_snapshot WHERE in_stock) USING (product_id)
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY tier) = 1
