-- uses: scoped_rows, income_rule_hits
SELECT rule_id, r.household_id, r.source_label, count(won) AS rows_matched,
       count(*) FILTER (won) AS rows_won, coalesce(sum(amount) FILTER (won), 0) AS amount_won,
       CASE WHEN rows_matched = 0 THEN 'unused' WHEN rows_won = 0 THEN 'shadowed' ELSE 'active' END
         AS status
FROM income_rules r LEFT JOIN (income_rule_hits JOIN scoped_rows USING (row_seq)) USING (rule_id)
GROUP BY 1, 2, 3
