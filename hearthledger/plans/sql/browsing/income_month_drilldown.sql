-- uses: requested_income
SELECT * EXCLUDE (request_kind) FROM requested_income WHERE request_kind = 'income_month'
