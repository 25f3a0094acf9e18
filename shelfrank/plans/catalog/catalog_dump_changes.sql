WITH dumps AS (
    SELECT DISTINCT * FROM catalog_dump
), dates AS (
    SELECT dump_date, lead(dump_date) OVER (ORDER BY dump_date) AS next_date
    FROM (SELECT DISTINCT dump_date FROM dumps)
), older AS (
    SELECT * FROM dumps JOIN dates USING (dump_date) WHERE next_date IS NOT NULL
)
SELECT coalesce(n.dump_date, o.next_date) AS dump_date,
    coalesce(n.product_id, o.product_id) AS product_id,
    CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    n.category, n.brand, n.price_cents, n.in_stock
FROM dumps n
FULL JOIN older o ON o.next_date = n.dump_date AND o.product_id = n.product_id
WHERE (n.product_id, n.category, n.brand, n.price_cents, n.in_stock)
    IS DISTINCT FROM (o.product_id, o.category, o.brand, o.price_cents, o.in_stock)
