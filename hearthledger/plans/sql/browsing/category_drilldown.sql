-- uses: requested_spend
SELECT * EXCLUDE (request_kind) FROM requested_spend
WHERE request_kind = 'category' AND position <= 200
