-- uses: classify_ledger
WITH entries AS (
  SELECT household_id, 'card_keywords' AS list_name, unnest(card_keywords) AS entry FROM households
  UNION SELECT household_id, 'transfer_merchants', unnest(transfer_merchants) FROM households
  UNION SELECT household_id, 'transfer_keywords', unnest(transfer_keywords) FROM households
), outflows AS (
  SELECT c.*, original_statement FROM classify_ledger c JOIN ledger_rows USING (row_seq)
  WHERE c.amount < 0
)
SELECT e.household_id, list_name, entry, count(row_seq) AS rows_caught,
       coalesce(sum(-amount), 0) AS amount_caught,
       CASE WHEN rows_caught > 0 THEN 'active'
            WHEN list_name = 'card_keywords' AND entry <> lower(entry) THEN 'wrong_case'
            WHEN list_name = 'transfer_keywords' AND entry <> upper(entry) THEN 'wrong_case'
            ELSE 'unused' END AS status
FROM entries e LEFT JOIN outflows o ON o.household_id = e.household_id AND CASE list_name
  WHEN 'card_keywords' THEN category = 'Credit Card Payment' AND contains(lower(merchant), entry)
  WHEN 'transfer_merchants' THEN category = 'Transfer' AND merchant = entry
  ELSE category = 'Transfer' AND contains(upper(original_statement), entry) END
WHERE entry IS NOT NULL
GROUP BY 1, 2, 3
