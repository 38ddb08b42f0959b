-- uses: classification
SELECT book, household_id, month, coalesce(sum(spend), 0) AS expenses,
       coalesce(sum(amount) FILTER (flow = 'income'), 0) AS income,
       coalesce(sum(amount) FILTER (flow = 'transfer_in'), 0) AS transfers
FROM classification
WHERE flow NOT IN ('transfer_out', 'ignored')
GROUP BY 1, 2, 3
