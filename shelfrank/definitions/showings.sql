-- Every published recommendation once.
SELECT DISTINCT
    user_id, make_timestamp(epoch_us(as_of)) AS as_of, rank, product_id, score, reason,
    price_cents, rule_id, final_price_cents, batch_id
FROM recommendation_log
