-- uses: enrich_events_asof
SELECT *, interest / nullif(sum(interest) OVER (PARTITION BY user_id), 0) AS share
FROM (
    SELECT user_id, category, count(*) AS interactions,
        sum(weight * pow(0.5, (epoch_us(TIMESTAMP '2024-01-28') - epoch_us(ts)) / 86400e6 / 7))
            AS interest
    FROM enrich_events_asof
    WHERE ts < TIMESTAMP '2024-01-28' AND category IS NOT NULL
    GROUP BY ALL
)
