-- uses: session_events
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 6 HOUR AS session_end,
    count(*) AS events, count(DISTINCT product_id) AS products,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM session_events
GROUP BY user_id, session_no
