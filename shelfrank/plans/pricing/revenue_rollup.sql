-- uses: shop_events, product_periods
SELECT CASE grouping(event_date, category, brand)
        WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
    event_date, category, brand, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    sum(coalesce(value_cents, 0))::BIGINT AS revenue_cents
FROM (
    SELECT e.ts::DATE AS event_date, p.category, p.brand, e.user_id, e.value_cents
    FROM shop_events e
    LEFT JOIN product_periods p
        ON p.product_id = e.product_id AND p.valid_from <= e.ts AND e.ts < p.until
    WHERE e.event_type = 'purchase'
)
GROUP BY ROLLUP (event_date, category, brand)
HAVING count(*) > 0
