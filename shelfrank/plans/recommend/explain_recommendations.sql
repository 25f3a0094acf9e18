-- uses: recommend_batch
SELECT r.user_id, r.rank, r.product_id, r.score, a.product_id AS because_of,
    a.affinity * n.shared_sessions AS contribution
FROM recommend_batch r
JOIN user_affinity a USING (user_id)
JOIN product_neighbours n ON n.product_id = a.product_id AND n.neighbour_id = r.product_id
QUALIFY row_number()
    OVER (PARTITION BY r.user_id, r.rank ORDER BY contribution DESC, because_of) = 1
