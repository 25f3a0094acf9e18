-- uses: session_events
WITH steps AS (
    SELECT * FROM session_events
    QUALIFY lag(product_id) OVER (PARTITION BY user_id, session_no ORDER BY ts, event_id)
        IS DISTINCT FROM product_id
), routes AS (
    SELECT user_id, session_no, list(product_id) OVER (
        PARTITION BY user_id, session_no ORDER BY ts, event_id
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS ahead
    FROM steps
)
SELECT ahead[1:stops] AS product_ids, count(DISTINCT (user_id, session_no)) AS sessions,
    count(*) AS occurrences
FROM routes JOIN range(3, 6) lengths(stops) ON stops <= len(ahead)
GROUP BY ALL
HAVING sessions >= 3
