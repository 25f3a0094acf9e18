-- Every product change once.
SELECT DISTINCT
    product_id, version, make_timestamp(epoch_us(ts)) AS ts, op, category, brand, price_cents,
    in_stock, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM product_change
