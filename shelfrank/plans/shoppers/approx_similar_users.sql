-- uses: interactions
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS products
    FROM (SELECT DISTINCT user_id, product_id FROM interactions)
    QUALIFY products >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    count(*) / (a.products + b.products - count(*)) AS jaccard
FROM members a JOIN members b USING (product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.products, b.products
HAVING jaccard >= 0.5
