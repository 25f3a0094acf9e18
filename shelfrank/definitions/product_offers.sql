-- Every product version with every rule version that fits it, at whatever time.
-- uses: product_periods, rule_periods
SELECT p.product_id, p.ts, p.version, r.rule_id, r.version AS rule_version, r.discount_bps,
    r.priority, r.active_from, r.active_to,
    (p.price_cents - p.price_cents::HUGEINT * r.discount_bps // 10000)::BIGINT AS offer_cents,
    row_number() OVER (ORDER BY r.priority DESC, r.discount_bps DESC, r.rule_id) AS precedence
FROM product_periods p
JOIN rule_periods r
    ON (r.category IS NULL OR r.category = p.category) AND (r.brand IS NULL OR r.brand = p.brand)
    AND p.price_cents >= r.min_price_cents
