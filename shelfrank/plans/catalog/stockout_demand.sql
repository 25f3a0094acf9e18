-- uses: interactions, product_periods
WITH sold_out AS (
    SELECT *,
        lag(until) OVER (PARTITION BY product_id ORDER BY ts) IS DISTINCT FROM valid_from AS opens
    FROM product_periods WHERE NOT in_stock
), spells AS (
    SELECT product_id, min(valid_from) AS out_from, max(until) AS until
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY ts) AS spell
        FROM sold_out)
    GROUP BY product_id, spell
)
SELECT s.product_id, out_from, nullif(until, TIMESTAMP 'infinity') AS out_to,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users
FROM spells s
LEFT JOIN interactions e ON e.product_id = s.product_id AND out_from <= e.ts AND e.ts < until
GROUP BY ALL
