-- uses: showings, shop_events, catalog_changes
WITH lists AS (
    SELECT user_id, batch_id, min(as_of) AS shown_at,
        lead(min(as_of)) OVER (PARTITION BY user_id ORDER BY batch_id) AS replaced_at
    FROM showings GROUP BY user_id, batch_id
), stock AS (
    SELECT product_id, ts, op = 'upsert' AND coalesce(in_stock, false) AS available
    FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, ts ORDER BY version DESC) = 1
), losses AS (
    SELECT l.*,
        CASE WHEN (
            SELECT arg_max(available, ts) FROM stock c
            WHERE c.product_id = s.product_id AND ts <= shown_at
        ) THEN least(
            (SELECT min(ts) FROM stock c
                WHERE c.product_id = s.product_id AND ts > shown_at AND NOT available),
            (SELECT min(greatest(ts, shown_at)) FROM shop_events e
                WHERE (e.user_id, e.product_id, event_type) = (s.user_id, s.product_id, 'purchase'))
        ) ELSE shown_at END AS lost_at
    FROM showings s JOIN lists l USING (user_id, batch_id)
)
SELECT user_id, batch_id, shown_at, replaced_at,
    CASE WHEN count(lost_at) = count(*) AND max(lost_at) < coalesce(replaced_at, 'infinity')
        THEN max(lost_at) END AS withdrawn_at
FROM losses GROUP BY user_id, batch_id, shown_at, replaced_at
