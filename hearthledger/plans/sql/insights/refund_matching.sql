-- uses: spend_rows
SELECT r.row_seq, r.household_id, r.amount, p.row_seq AS purchase_row_seq,
       p.spend AS purchase_spend,
       r.txn_date - p.txn_date AS days_apart,
       CASE WHEN p.spend = r.amount THEN 'full' WHEN p.spend > r.amount
         THEN 'partial' ELSE 'none' END
         AS match_kind
FROM (FROM spend_rows WHERE flow = 'refund') r
LEFT JOIN (FROM spend_rows WHERE flow = 'expense') p
  ON p.household_id = r.household_id AND p.merchant = r.merchant AND p.spend >= r.amount
 AND p.txn_date BETWEEN r.txn_date - 90 AND r.txn_date
QUALIFY row_number() OVER (
  PARTITION BY r.row_seq ORDER BY p.spend = r.amount DESC, p.txn_date DESC, p.row_seq) = 1
