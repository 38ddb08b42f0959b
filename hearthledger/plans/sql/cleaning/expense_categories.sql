-- uses: classify_ledger
SELECT household_id, category, count(*) FILTER (amount < 0) AS outflow_rows,
       sum(-amount) FILTER (amount < 0) AS outflow_total,
       min(row_seq) FILTER (amount < 0) AS first_row_seq,
       count(*) FILTER (flow = 'refund') AS refund_rows,
       coalesce(sum(amount) FILTER (flow = 'refund'), 0) AS refund_total,
       refund_total > outflow_total AS suspect
FROM classify_ledger
WHERE category IS NOT NULL
GROUP BY 1, 2
HAVING outflow_rows > 0
