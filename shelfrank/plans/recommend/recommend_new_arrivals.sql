-- uses: past_interactions, catalog_snapshot
WITH arrivals AS (
    SELECT * FROM catalog_snapshot
    JOIN (
        SELECT product_id, min(ts) AS launched_at FROM catalog_changes WHERE op = 'upsert'
        GROUP BY product_id
    ) USING (product_id)
    WHERE in_stock AND launched_at >= TIMESTAMP '2024-01-21'
), touches AS (
    SELECT user_id, weight, category, brand
    FROM past_interactions JOIN catalog_snapshot USING (product_id)
), matches AS (
    SELECT user_id, product_id, launched_at, weight FROM touches JOIN arrivals USING (category)
    UNION ALL
    SELECT user_id, product_id, launched_at, weight FROM touches JOIN arrivals USING (brand)
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY sum(weight) DESC, launched_at DESC, product_id
    )::INT AS rank,
    product_id, sum(weight)::BIGINT AS score, launched_at
FROM matches ANTI JOIN past_interactions USING (user_id, product_id)
GROUP BY user_id, product_id, launched_at
QUALIFY rank <= 5
