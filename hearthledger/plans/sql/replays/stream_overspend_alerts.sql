-- uses: ledger_dedup
WITH sums AS (
  SELECT household_id, category, date_trunc('month', txn_ts) AS first_day, row_seq,
         sum(-amount) OVER (
           PARTITION BY household_id, category, date_trunc('month', txn_ts) ORDER BY row_seq)
             AS outflow
  FROM ledger_dedup
  WHERE amount < 0 AND txn_ts IS NOT NULL AND category IS NOT NULL
)
SELECT s.household_id, s.category, strftime(s.first_day, '%Y-%m') AS month, s.row_seq, s.outflow,
       p.outflow AS previous_outflow
FROM sums s ASOF JOIN sums p
  ON p.household_id = s.household_id AND p.category = s.category
 AND p.first_day + INTERVAL 1 MONTH = s.first_day AND s.row_seq > p.row_seq
WHERE s.outflow >= 100 AND s.outflow > 2 * p.outflow
QUALIFY row_number() OVER (PARTITION BY s.household_id, s.category, s.first_day ORDER BY s.row_seq)
  = 1
