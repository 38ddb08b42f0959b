-- uses: feed_with_and_without_income_rules as raw, classification, income_rule_match
SELECT household_id, plain.flow AS flow_without, ruled.flow AS flow_with, count(*) AS rows_moved,
       sum(ruled.amount) AS amount_moved, count(DISTINCT rule_id) AS rule_count
FROM classification plain JOIN classification ruled USING (household_id, row_seq)
JOIN income_rule_match USING (household_id, row_seq)
WHERE plain.book = 'without income rules' AND ruled.book = 'with income rules'
  AND plain.flow <> ruled.flow
GROUP BY ALL
