-- uses: session_events
WITH viewed AS (
    SELECT user_id, session_no, product_id AS viewed_id, min(ts) AS viewed_at
    FROM session_events WHERE event_type = 'view' GROUP BY ALL
), bought AS (
    SELECT user_id, session_no, product_id AS bought_id, max(ts) AS bought_at
    FROM session_events WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT viewed_id, bought_id,
    row_number() OVER (PARTITION BY viewed_id ORDER BY count(*) DESC, bought_id)::INT AS rank,
    count(*) AS sessions
FROM viewed JOIN bought USING (user_id, session_no)
WHERE viewed_id <> bought_id AND viewed_at < bought_at
GROUP BY viewed_id, bought_id
HAVING count(*) >= 2
QUALIFY rank <= 5
