-- The usable versions of rules, with the time in which each is both current and running.
-- uses: rule_changes
SELECT *, greatest(ts, starts_at) AS active_from, least(valid_to, ends_at) AS active_to
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY rule_id ORDER BY ts, version) AS valid_to
    FROM rule_changes
)
WHERE op = 'upsert' AND discount_bps BETWEEN 0 AND 10000 AND min_price_cents IS NOT NULL
    AND priority IS NOT NULL AND starts_at IS NOT NULL AND ends_at IS NOT NULL
