-- uses: on_time_interactions
SELECT event_id, user_id, product_id, ts + INTERVAL 24 HOUR AS due_at
FROM on_time_interactions
WHERE event_type <> 'view'
QUALIFY event_type = 'click' AND due_at <= (SELECT max(ts) FROM on_time_interactions)
    AND due_at <= lead(ts, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY user_id, product_id ORDER BY ts, event_id)
