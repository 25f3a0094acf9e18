-- uses: on_time_interactions
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, product_id)::INT AS rank,
    product_id, score
FROM (
    SELECT ts::DATE + step * INTERVAL 1 DAY AS as_of, product_id, sum(weight)::BIGINT AS score
    FROM on_time_interactions, range(1, 8) steps(step)
    GROUP BY ALL
)
QUALIFY rank <= 20
