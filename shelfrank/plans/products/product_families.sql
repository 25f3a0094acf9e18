-- uses: product_neighbours
WITH RECURSIVE links AS (
    SELECT a.product_id, a.neighbour_id
    FROM product_neighbours a
    JOIN product_neighbours b ON b.product_id = a.neighbour_id AND b.neighbour_id = a.product_id
    WHERE a.rank <= 10 AND b.rank <= 10 AND a.shared_sessions >= 2
), reached(product_id, relative_id) AS (
    SELECT DISTINCT product_id, product_id FROM product_neighbours
    UNION
    SELECT neighbour_id, relative_id FROM reached JOIN links USING (product_id)
    WHERE relative_id < neighbour_id
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(relative_id) AS family_id FROM reached GROUP BY ALL)
