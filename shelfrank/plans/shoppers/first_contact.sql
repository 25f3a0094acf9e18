-- uses: interactions
SELECT user_id, product_id, event_id, ts, event_type
FROM interactions
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts, event_id) = 1
