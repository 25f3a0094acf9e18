-- uses: recommend_batch, recommend_popular
WITH truth AS (
    SELECT DISTINCT user_id, product_id FROM interactions
    WHERE ts >= TIMESTAMP '2024-01-28' AND user_id IN (SELECT user_id FROM past_interactions)
), hits AS (
    SELECT 'personal' AS method, user_id, rank FROM recommend_batch NATURAL JOIN truth
    UNION ALL
    SELECT 'popular', user_id, rank FROM recommend_popular NATURAL JOIN truth
), settings AS (
    FROM (VALUES ('personal'), ('popular')) m(method), (VALUES (1), (3), (5)) c(k)
), per_user AS (
    SELECT s.method, s.k, u.user_id, u.wanted, count(h.rank) AS found,
        coalesce(sum(1 / log2(h.rank + 1)), 0) AS gain
    FROM settings s
    CROSS JOIN (SELECT user_id, count(*) AS wanted FROM truth GROUP BY ALL) u
    LEFT JOIN hits h ON h.method = s.method AND h.user_id = u.user_id AND h.rank <= s.k
    GROUP BY ALL
), ideals AS (
    SELECT places, sum(1 / log2(places + 1)) OVER (ORDER BY places) AS ideal
        FROM range(1, 6) r(places)
)
SELECT method, k, count(user_id) AS users, avg((found > 0)::INT) AS hit_rate,
    avg(found / k) AS precision_at_k, avg(found / wanted) AS recall_at_k, avg(gain / ideal) AS ndcg
FROM settings
LEFT JOIN per_user USING (method, k)
LEFT JOIN ideals ON places = least(k, wanted)
GROUP BY method, k
