-- uses: catalog_snapshot
SELECT product_id,
    row_number()
        OVER (PARTITION BY product_id ORDER BY price_gap_cents, substitute_id)::INT AS rank,
    substitute_id, price_gap_cents
FROM (
    SELECT gone.product_id, other.product_id AS substitute_id,
        abs(gone.price_cents - other.price_cents) AS price_gap_cents
    FROM catalog_snapshot gone JOIN catalog_snapshot other USING (category)
    WHERE NOT gone.in_stock AND other.in_stock
)
WHERE price_gap_cents IS NOT NULL
QUALIFY rank <= 3
