-- uses: past_interactions
SELECT user_id, product_id, sum(weight)::BIGINT AS affinity
FROM past_interactions
WHERE ts >= TIMESTAMP '2024-01-26'
GROUP BY ALL
