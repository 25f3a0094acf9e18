-- uses: session_events, product_periods
WITH viewed AS (
    SELECT *, min(ts) FILTER (event_type = 'view')
        OVER (PARTITION BY user_id, session_no, product_id) AS viewed_at
    FROM session_events
), clicked AS (
    SELECT *, min(ts) FILTER (event_type = 'click' AND ts >= viewed_at)
        OVER (PARTITION BY user_id, session_no, product_id) AS clicked_at
    FROM viewed
), journeys AS (
    SELECT user_id, session_no, product_id, viewed_at, clicked_at,
        bool_or(event_type = 'purchase' AND ts >= clicked_at) AS bought
    FROM clicked
    WHERE viewed_at IS NOT NULL
    GROUP BY ALL
)
SELECT p.category, count(*) AS viewed, count(clicked_at) AS clicked,
    count(*) FILTER (bought) AS purchased, count(*) FILTER (bought) / count(*) AS conversion_rate
FROM journeys j
LEFT JOIN product_periods p
    ON p.product_id = j.product_id AND p.valid_from <= viewed_at AND viewed_at < p.until
GROUP BY ALL
