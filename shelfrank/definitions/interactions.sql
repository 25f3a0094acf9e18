-- The events that show interest in a product, with their weight.
-- uses: shop_events
SELECT *, CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 ELSE 5 END AS weight
FROM shop_events
WHERE product_id IS NOT NULL AND event_type IN ('view', 'click', 'purchase')
