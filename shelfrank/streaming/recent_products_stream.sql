-- uses: on_time_interactions
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC)::INT AS position,
    product_id, ts AS last_ts
FROM (
    SELECT * FROM on_time_interactions
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, event_id DESC) = 1
)
QUALIFY position <= 10
