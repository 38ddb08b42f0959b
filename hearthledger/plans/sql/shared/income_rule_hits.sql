SELECT row_seq, rule_id, source_label, rule_id = min(rule_id) OVER (PARTITION BY row_seq) AS won
FROM ledger_rows JOIN income_rules USING (household_id)
WHERE amount > 0
  AND (list_bool_or([contains(original_statement, part) FOR part IN statement_contains])
       OR contains(merchant, merchant_contains) OR merchant = merchant_exact)
