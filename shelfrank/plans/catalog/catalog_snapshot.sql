-- uses: product_periods
SELECT product_id, version, ts, category, brand, price_cents, in_stock
FROM product_periods
WHERE valid_from <= TIMESTAMP '2024-01-28' AND TIMESTAMP '2024-01-28' < until
