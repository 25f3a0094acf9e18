-- uses: on_time_interactions
WITH flagged AS (
    SELECT *, ts + INTERVAL 3 DAY < lead(ts, 1, (SELECT max(ts) FROM on_time_interactions))
        OVER (PARTITION BY user_id ORDER BY ts) AS then_idle
    FROM on_time_interactions
), remembered AS (
    SELECT * FROM flagged
    QUALIFY NOT bool_or(then_idle) OVER (PARTITION BY user_id ORDER BY ts DESC)
        AND row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC)::INT AS position,
    product_id, ts AS last_ts
FROM remembered
QUALIFY position <= 10
