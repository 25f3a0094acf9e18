-- uses: dedup_events_stream
SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(value_cents) FILTER (event_type = 'purchase'), 0)::BIGINT AS revenue_cents,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM dedup_events_stream
GROUP BY ALL
