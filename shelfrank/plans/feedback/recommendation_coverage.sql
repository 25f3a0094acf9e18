-- uses: showings, product_periods
WITH days AS (
    SELECT DISTINCT as_of::DATE AS shown_date FROM showings
), exposures AS (
    SELECT shown_date, p.product_id, count(s.rank) AS exposure
    FROM days
    JOIN product_periods p ON p.valid_from <= shown_date AND shown_date < p.until
    LEFT JOIN showings s ON s.product_id = p.product_id AND s.as_of::DATE = shown_date
    GROUP BY ALL
), levels AS (
    SELECT shown_date, exposure, count(*) AS products FROM exposures GROUP BY ALL
), differences AS (
    SELECT shown_date, sum(abs(a.exposure - b.exposure) * a.products * b.products) AS difference
    FROM levels a JOIN levels b USING (shown_date)
    GROUP BY ALL
)
SELECT shown_date, count(exposure) AS live_products,
    count(*) FILTER (exposure > 0) AS shown_products,
    coalesce(sum(exposure), 0)::BIGINT AS showings,
    shown_products / nullif(live_products, 0) AS coverage,
    difference / nullif(2 * live_products * sum(exposure), 0) AS gini
FROM days LEFT JOIN exposures USING (shown_date) LEFT JOIN differences USING (shown_date)
GROUP BY shown_date, difference
