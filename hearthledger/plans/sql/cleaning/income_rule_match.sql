-- uses: income_rule_hits
SELECT row_seq, household_id, min(rule_id) AS rule_id,
       arg_min(source_label, rule_id) AS source_label,
       count(won) AS rules_matched
FROM ledger_rows LEFT JOIN income_rule_hits USING (row_seq)
WHERE amount > 0
GROUP BY row_seq, household_id
