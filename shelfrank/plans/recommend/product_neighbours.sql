-- uses: session_events
WITH firsts AS (
    SELECT * FROM session_events
    WHERE ts < TIMESTAMP '2024-01-28'
    QUALIFY row_number()
        OVER (PARTITION BY user_id, session_no, product_id ORDER BY ts, event_id) = 1
), baskets AS (
    SELECT * FROM firsts
    QUALIFY row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts, event_id) <= 50
)
SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS shared_sessions,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank
FROM baskets a JOIN baskets b USING (user_id, session_no)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY rank <= 20
