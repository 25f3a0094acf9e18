-- uses: session_events
WITH firsts AS (
    SELECT * FROM session_events
    QUALIFY row_number()
        OVER (PARTITION BY user_id, session_no, product_id ORDER BY ts, event_id) = 1
), baskets AS (
    SELECT * FROM firsts
    QUALIFY row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts, event_id) <= 50
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_sessions
FROM baskets a JOIN baskets b USING (user_id, session_no)
WHERE a.product_id < b.product_id
GROUP BY ALL
