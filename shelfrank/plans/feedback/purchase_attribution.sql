-- uses: showings, shop_events
SELECT e.event_id, e.user_id, e.product_id, e.value_cents,
    s.as_of AS shown_at, s.batch_id, s.rank, s.reason
FROM shop_events e
LEFT JOIN showings s
    ON s.user_id = e.user_id AND s.product_id = e.product_id
    AND s.as_of <= e.ts AND e.ts < s.as_of + INTERVAL 24 HOUR
WHERE e.event_type = 'purchase'
QUALIFY row_number()
    OVER (PARTITION BY e.event_id ORDER BY s.as_of DESC, s.batch_id DESC, s.rank) = 1
