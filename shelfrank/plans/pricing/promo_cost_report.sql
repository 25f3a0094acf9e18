-- uses: priced_interactions
SELECT ts::DATE AS event_date, rule_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    sum(price_cents)::BIGINT AS list_cents,
    sum(price_cents - final_price_cents)::BIGINT AS discount_cents,
    sum(final_price_cents)::BIGINT AS net_cents
FROM priced_interactions
WHERE event_type = 'purchase' AND price_cents IS NOT NULL
GROUP BY ALL
