-- uses: income_rows
SELECT household_id, income_source, count(*) AS paydays, median(gap::DOUBLE) AS median_gap,
       max(txn_date) AS last_date, arg_max(paid, txn_date) AS last_amount,
       DATE '2026-07-15' - last_date AS days_since, days_since > 1.5 * median_gap AS overdue
FROM (
  SELECT household_id, income_source, txn_date, sum(amount) AS paid,
         txn_date - lag(txn_date) OVER (PARTITION BY household_id, income_source ORDER BY txn_date)
           AS gap
  FROM income_rows
  WHERE txn_date <= DATE '2026-07-15'
  GROUP BY 1, 2, 3
)
GROUP BY 1, 2
HAVING count(*) >= 3
