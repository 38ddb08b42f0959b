SELECT row_seq, household_id, amount, CASE
  WHEN category = 'Balance Adjustments' THEN 'category'
  WHEN category = 'Credit Card Payment'
   AND list_bool_or([contains(lower(merchant), word) FOR word IN card_keywords]) THEN 'card_payment'
  WHEN category = 'Transfer' AND list_contains(transfer_merchants, merchant) THEN 'merchant'
  WHEN category = 'Transfer'
   AND list_bool_or([contains(upper(original_statement), word) FOR word IN transfer_keywords])
    THEN 'statement'
  END AS reason
FROM ledger_rows LEFT JOIN households USING (household_id)
WHERE amount < 0 AND reason IS NOT NULL
