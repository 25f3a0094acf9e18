-- uses: enrich_events_asof
SELECT event_date, category,
    row_number()
        OVER (PARTITION BY event_date, category ORDER BY score DESC, product_id)::INT AS rank,
    product_id, score
FROM (
    SELECT ts::DATE AS event_date, category, product_id, sum(weight)::BIGINT AS score
    FROM enrich_events_asof
    WHERE category IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 5
