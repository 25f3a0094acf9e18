-- uses: interactions, catalog_snapshot
SELECT product_id, count(*) AS interactions
FROM interactions ANTI JOIN catalog_snapshot USING (product_id)
GROUP BY ALL
