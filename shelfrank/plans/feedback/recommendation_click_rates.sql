-- uses: showings, shop_events
SELECT as_of::DATE AS shown_date, reason, rank, count(*) AS showings,
    count(*) FILTER (hit) AS clicked, avg(hit::INT) AS click_rate
FROM (
    SELECT *, EXISTS (
        FROM shop_events e
        WHERE e.event_type = 'click' AND e.user_id = s.user_id AND e.product_id = s.product_id
            AND e.ts >= s.as_of AND e.ts < s.as_of + INTERVAL 1 HOUR
    ) AS hit
    FROM showings s
)
GROUP BY ALL
