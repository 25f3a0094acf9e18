-- uses: interactions, catalog_changes
WITH changes AS (
    SELECT product_id, ts, arrived_at,
        {'ts': ts, 'version': version,
            'price': CASE WHEN op = 'upsert' THEN price_cents END} AS change
    FROM catalog_changes
), compared AS (
    SELECT e.event_id, e.product_id, max(change) AS truth,
        max(change) FILTER (c.arrived_at <= e.arrived_at) AS known
    FROM interactions e JOIN changes c ON c.product_id = e.product_id AND c.ts <= e.ts
    GROUP BY ALL
)
SELECT event_id, product_id, known.version AS known_version, truth.version AS true_version,
    known.price AS known_price_cents, truth.price AS true_price_cents
FROM compared
WHERE known.version IS DISTINCT FROM truth.version
