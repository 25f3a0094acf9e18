-- The live versions of products. `until` is `valid_to` with infinity for an open end.
-- uses: catalog_changes
SELECT *, ts AS valid_from, coalesce(valid_to, TIMESTAMP 'infinity') AS until
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY product_id ORDER BY ts, version) AS valid_to
    FROM catalog_changes
)
WHERE op = 'upsert' AND valid_to IS DISTINCT FROM ts
