-- uses: spend_rows
WITH days AS (
  SELECT household_id, merchant, txn_date, sum(spend) AS charge,
         txn_date - lag(txn_date) OVER (PARTITION BY household_id, merchant ORDER BY txn_date)
           AS gap
  FROM spend_rows
  WHERE flow = 'expense' AND merchant IS NOT NULL
  GROUP BY 1, 2, 3
), banded AS (
  SELECT *, unnest(['weekly', 'fortnightly', 'monthly']) AS cadence,
         unnest([6, 13, 27]) AS shortest,
         unnest([8, 15, 34]) AS longest
  FROM days
)
SELECT household_id, merchant, cadence, count(*) AS charges, min(txn_date) AS first_date,
       max(txn_date) AS last_date, arg_max(charge, txn_date) AS last_amount,
       last_amount - list(charge ORDER BY txn_date DESC)[2] AS price_change,
       last_date + 2 * longest >= DATE '2026-07-15' AS active
FROM banded
GROUP BY household_id, merchant, cadence, longest
HAVING count(*) >= 4 AND count(*) FILTER (gap BETWEEN shortest AND longest) >= 0.75 * count(gap)
