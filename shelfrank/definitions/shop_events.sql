-- Every event once.
SELECT DISTINCT
    event_id, make_timestamp(epoch_us(ts)) AS ts, user_id, product_id, event_type, value_cents,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM clickstream
