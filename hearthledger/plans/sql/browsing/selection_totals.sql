-- uses: requested_spend, requested_income
SELECT request_id, household_id, request_kind, count(amount) AS matches,
       coalesce(sum(amount), 0) AS total
FROM (SELECT DISTINCT * FROM view_requests)
LEFT JOIN (
  SELECT request_id, amount FROM requested_income
  UNION ALL
  SELECT request_id, spend FROM requested_spend
) USING (request_id)
WHERE request_kind IN ('search', 'category', 'merchant', 'income_source', 'income_month')
GROUP BY 1, 2, 3
