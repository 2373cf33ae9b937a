SELECT state, row_number() OVER (ORDER BY state)::INTEGER AS state_rank
FROM (SELECT DISTINCT state FROM review_listings WHERE state <> '')
