-- uses: on_time_interactions
SELECT product_id, hour_start, events,
    coalesce(sum(events) OVER (
        PARTITION BY product_id ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0)::BIGINT AS prior_events
FROM (
    SELECT product_id, date_trunc('hour', ts) AS hour_start, count(*) AS events
    FROM on_time_interactions
    GROUP BY ALL
)
QUALIFY events >= 10 AND 3 * events >= prior_events
