-- uses: product_periods
WITH newest AS (
    SELECT max(dump_date)::TIMESTAMP AS dumped_at FROM catalog_dump
), target AS (
    SELECT DISTINCT * FROM catalog_dump WHERE dump_date = (FROM newest)
), live AS (
    SELECT * FROM product_periods WHERE valid_from <= (FROM newest) AND (FROM newest) < until
), versions AS (
    SELECT product_id, max(version) AS last_version FROM product_change GROUP BY ALL
)
SELECT product_id, coalesce(last_version, 0) + 1 AS version, (FROM newest) AS ts,
    CASE WHEN t.dump_date IS NULL THEN 'delete' ELSE 'upsert' END AS op,
    t.category, t.brand, t.price_cents, t.in_stock
FROM target t
FULL JOIN live l USING (product_id)
LEFT JOIN versions USING (product_id)
WHERE (t.product_id, t.category, t.brand, t.price_cents, t.in_stock)
    IS DISTINCT FROM (l.product_id, l.category, l.brand, l.price_cents, l.in_stock)
