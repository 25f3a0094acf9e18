-- uses: showings
SELECT * FROM showings QUALIFY batch_id = max(batch_id) OVER (PARTITION BY user_id)
