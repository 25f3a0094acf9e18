-- Interactions with the number of their session, counted per shopper.
-- uses: interactions
SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_no
FROM (
    SELECT *,
        CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 6 HOUR
            THEN 0 ELSE 1 END AS opens
    FROM interactions
)
