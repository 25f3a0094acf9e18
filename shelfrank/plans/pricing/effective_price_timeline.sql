-- uses: product_offers
WITH moments AS (
    SELECT product_id, version, valid_from AS moment FROM product_periods
    UNION SELECT product_id, version, active_from FROM product_offers
    UNION SELECT product_id, version, active_to FROM product_offers
), priced AS (
    SELECT p.product_id, m.moment, p.until, p.price_cents, o.rule_id,
        coalesce(o.offer_cents, p.price_cents) AS final_price_cents
    FROM moments m
    JOIN product_periods p USING (product_id, version)
    LEFT JOIN product_offers o
        ON o.product_id = p.product_id AND o.version = p.version
        AND o.active_from <= m.moment AND m.moment < o.active_to
    WHERE p.valid_from <= m.moment AND m.moment < p.until
    QUALIFY row_number() OVER (PARTITION BY p.product_id, m.moment ORDER BY o.precedence) = 1
), pieces AS (
    SELECT *, least(until, lead(moment) OVER (PARTITION BY product_id ORDER BY moment)) AS piece_end
    FROM priced
), flagged AS (
    SELECT *,
        lag((piece_end, price_cents, rule_id, final_price_cents))
            OVER (PARTITION BY product_id ORDER BY moment)
            IS DISTINCT FROM (moment, price_cents, rule_id, final_price_cents) AS opens
    FROM pieces
)
SELECT product_id, min(moment) AS valid_from,
    nullif(max(piece_end), TIMESTAMP 'infinity') AS valid_to, price_cents, rule_id,
        final_price_cents
FROM (SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY moment) AS run FROM flagged)
GROUP BY product_id, run, price_cents, rule_id, final_price_cents
