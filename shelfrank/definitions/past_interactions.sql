-- The interactions before the default as-of time.
-- uses: interactions
SELECT * FROM interactions WHERE ts < TIMESTAMP '2024-01-28'
