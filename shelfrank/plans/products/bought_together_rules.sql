-- uses: session_events
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT user_id, session_no, product_id
        FROM session_events WHERE event_type = 'purchase')
)
SELECT a.product_id, b.product_id AS other_id, count(*) AS baskets,
    count(*) / a.holding AS confidence,
    count(*) / a.holding * (SELECT count(DISTINCT (user_id, session_no))
        FROM bought) / b.holding AS lift
FROM bought a JOIN bought b USING (user_id, session_no)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 2
