-- Interactions with the price and best rule of their moment.
-- uses: enrich_events_asof, product_offers
SELECT e.*, o.rule_id, coalesce(o.offer_cents, e.price_cents) AS final_price_cents
FROM enrich_events_asof e
LEFT JOIN product_offers o
    ON o.product_id = e.product_id AND o.version = e.version
    AND o.active_from <= e.ts AND e.ts < o.active_to
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY o.precedence) = 1
