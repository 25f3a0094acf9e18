-- uses: interactions
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (SELECT DISTINCT user_id, product_id FROM interactions)
)
SELECT a.product_id, b.product_id AS similar_id,
    row_number() OVER (
        PARTITION BY a.product_id ORDER BY count(*) * count(*) / b.audience DESC, b.product_id
    )::INT AS rank,
    count(*) AS shared_users, count(*) / sqrt(a.audience * b.audience) AS cosine
FROM audiences a JOIN audiences b USING (user_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING count(*) >= 3
QUALIFY rank <= 10
