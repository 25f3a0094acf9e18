-- uses: priced_interactions, on_time_interactions
SELECT event_id, ts, user_id, product_id, price_cents, rule_id, final_price_cents
FROM priced_interactions SEMI JOIN on_time_interactions USING (event_id)
