-- uses: on_time_interactions
SELECT ts::DATE::TIMESTAMP AS window_start, ts::DATE + INTERVAL 1 DAY AS window_end, product_id,
    count(*) AS events, sum(weight)::BIGINT AS weight
FROM on_time_interactions
GROUP BY ALL
