-- uses: enrich_events_asof, product_offers
SELECT e.event_id, e.product_id, e.price_cents, o.rule_id, o.rule_version, o.discount_bps,
    o.priority
FROM enrich_events_asof e
LEFT JOIN product_offers o
    ON o.product_id = e.product_id AND o.version = e.version
    AND o.active_from <= e.ts AND e.ts < o.active_to
