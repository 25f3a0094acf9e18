-- uses: on_time_interactions
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, product_id,
    count(*) AS events, sum(weight)::BIGINT AS weight
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - step * INTERVAL 6 HOUR AS window_start
    FROM on_time_interactions, range(4) steps(step)
)
GROUP BY ALL
