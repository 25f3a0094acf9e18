-- The interactions that live jobs count.
-- uses: interactions
SELECT * FROM interactions WHERE arrived_at <= ts + INTERVAL 10 MINUTE
