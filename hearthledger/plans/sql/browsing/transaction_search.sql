-- uses: requested_spend
SELECT * EXCLUDE (request_kind) FROM requested_spend
WHERE request_kind = 'search' AND position <= 200
