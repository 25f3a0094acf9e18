-- uses: product_offers
WITH trial AS (
    SELECT DISTINCT purchase_id, make_timestamp(epoch_us(ts)) AS ts, product_id, arm
    FROM promo_trial WHERE arm IN ('promoted', 'control')
), won AS (
    SELECT t.arm, o.rule_id
    FROM trial t
    JOIN product_periods p
        ON p.product_id = t.product_id AND p.valid_from <= t.ts AND t.ts < p.until
    JOIN product_offers o
        ON o.product_id = p.product_id AND o.version = p.version
        AND o.active_from <= t.ts AND t.ts < o.active_to
    QUALIFY row_number() OVER (PARTITION BY t.purchase_id ORDER BY o.precedence) = 1
), arms AS (
    SELECT rule_id, count(*) FILTER (arm = 'promoted') AS a, count(*) FILTER (arm = 'control') AS b,
        (a + 1.96 ** 2 / 2) / (a + b + 1.96 ** 2) AS centre,
        1.96 * sqrt(a * b / (a + b) + 1.96 ** 2 / 4) / (a + b + 1.96 ** 2) AS radius
    FROM won GROUP BY rule_id
)
SELECT rule_id, a AS promoted_purchases, b AS control_purchases, a - b AS extra_purchases,
    a / nullif(b, 0) AS lift, (centre - radius) / (1 - centre + radius) AS lift_low,
    CASE WHEN b > 0 THEN (centre + radius) / (1 - centre - radius) END AS lift_high
FROM arms
