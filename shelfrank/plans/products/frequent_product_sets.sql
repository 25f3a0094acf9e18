-- uses: session_events
WITH singles AS (
    SELECT * FROM (SELECT DISTINCT user_id, session_no, product_id AS p1 FROM session_events)
    QUALIFY count(*) OVER (PARTITION BY p1) >= 10
), pairs AS (
    SELECT a.*, b.p1 AS p2 FROM singles a JOIN singles b USING (user_id, session_no)
    WHERE a.p1 < b.p1
    QUALIFY count(*) OVER (PARTITION BY a.p1, b.p1) >= 10
), triples AS (
    SELECT a.*, b.p2 AS p3 FROM pairs a JOIN pairs b USING (user_id, session_no, p1)
    WHERE a.p2 < b.p2
    QUALIFY count(*) OVER (PARTITION BY p1, a.p2, b.p2) >= 10
), quadruples AS (
    SELECT a.*, b.p3 AS p4 FROM triples a JOIN triples b USING (user_id, session_no, p1, p2)
    WHERE a.p3 < b.p3
    QUALIFY count(*) OVER (PARTITION BY p1, p2, a.p3, b.p3) >= 10
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS sessions
FROM (
    SELECT [p1, p2] AS product_ids FROM pairs
    UNION ALL SELECT [p1, p2, p3] FROM triples
    UNION ALL SELECT [p1, p2, p3, p4] FROM quadruples
)
GROUP BY ALL
