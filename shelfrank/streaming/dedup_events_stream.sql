-- uses: shop_events
SELECT * FROM shop_events WHERE arrived_at <= ts + INTERVAL 10 MINUTE
