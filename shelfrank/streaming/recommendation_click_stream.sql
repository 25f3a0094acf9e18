-- uses: showings, on_time_interactions
SELECT s.user_id, s.batch_id, s.rank, s.product_id,
    count(e.event_id) AS click_count, min(e.ts) AS first_click_ts
FROM showings s
LEFT JOIN (FROM on_time_interactions WHERE event_type = 'click') e
    ON e.user_id = s.user_id AND e.product_id = s.product_id
    AND e.ts >= s.as_of AND e.ts < s.as_of + INTERVAL 1 HOUR
GROUP BY ALL
