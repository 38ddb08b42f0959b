-- uses: valid_exports, export_load
WITH payments AS (
  SELECT household_id, txn_ts, merchant, amount, account_name,
         coalesce(list(DISTINCT [original_statement]) FILTER (age = 1), []) AS in_newest,
         coalesce(list(DISTINCT [original_statement]) FILTER (has_statement), []) AS stated
  FROM export_load JOIN valid_exports USING (household_id, export_id)
  JOIN export_validation USING (household_id, export_id)
  WHERE txn_ts IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *, CASE WHEN len(in_newest) = 0 THEN greatest(len(stated), 1)
                 WHEN has_statement THEN len(stated) - len(in_newest) ELSE 0 END AS lost
  FROM payments JOIN valid_exports USING (household_id)
  JOIN export_validation USING (household_id, export_id)
  WHERE age = 1
)
SELECT household_id, strftime(txn_ts, '%Y-%m') AS month, export_id,
       sum(len(in_newest))::BIGINT AS kept, sum(lost)::BIGINT AS dropped,
       coalesce(sum(-amount * lost) FILTER (amount < 0), 0) AS dropped_outflow,
       coalesce(sum(amount * lost) FILTER (amount > 0), 0) AS dropped_inflow
FROM compared
GROUP BY 1, 2, 3
HAVING dropped > 0
