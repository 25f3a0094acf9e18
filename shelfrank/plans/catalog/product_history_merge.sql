-- uses: product_periods
SELECT product_id, version, valid_from, valid_to, category, brand, price_cents, in_stock
FROM product_periods
