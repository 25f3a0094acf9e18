-- uses: past_interactions
SELECT row_number() OVER (ORDER BY sum(weight) DESC, product_id)::INT AS rank,
    product_id, sum(weight)::BIGINT AS score
FROM past_interactions
WHERE ts >= TIMESTAMP '2024-01-21'
GROUP BY product_id
QUALIFY rank <= 20
