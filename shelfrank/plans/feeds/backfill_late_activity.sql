-- uses: interactions
SELECT ts::DATE AS event_date, product_id,
    count(*) FILTER (arrived_at <= ts + INTERVAL 10 MINUTE) AS on_time_events,
    count(*) FILTER (arrived_at > ts + INTERVAL 10 MINUTE) AS late_events,
    count(*) AS events, sum(weight)::BIGINT AS weight
FROM interactions
GROUP BY ALL
