-- Every rule change once.
SELECT DISTINCT
    rule_id, version, make_timestamp(epoch_us(ts)) AS ts, op, category, brand, min_price_cents,
    discount_bps, priority, make_timestamp(epoch_us(starts_at)) AS starts_at,
    make_timestamp(epoch_us(ends_at)) AS ends_at
FROM promo_rule
