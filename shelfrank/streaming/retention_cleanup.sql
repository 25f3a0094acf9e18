-- uses: shop_events, catalog_changes, rule_changes
WITH changes AS (
    SELECT 'product-change' AS feed, product_id AS id, version, ts, op AS kind FROM catalog_changes
    UNION ALL
    SELECT 'promo-rule', rule_id, version, ts, op FROM rule_changes
)
SELECT * FROM changes
QUALIFY ts >= TIMESTAMP '2024-01-21' OR row_number()
    OVER (PARTITION BY feed, id, ts < TIMESTAMP '2024-01-21' ORDER BY ts DESC, version DESC) = 1
UNION ALL
SELECT 'clickstream', event_id, NULL, ts, event_type FROM shop_events
QUALIFY ts >= TIMESTAMP '2024-01-21' OR event_type = 'purchase' AND product_id IS NOT NULL
    AND row_number() OVER (PARTITION BY user_id, product_id, event_type ORDER BY ts, event_id) = 1
