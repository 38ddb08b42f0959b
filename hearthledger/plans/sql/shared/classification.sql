-- Classifies the rows of `raw`, separately for each household and value of `book`.
WITH RECURSIVE scoped AS (
  SELECT *
  FROM (
    SELECT * FROM raw
    QUALIFY row_number() OVER (
      PARTITION BY book, household_id, txn_ts, merchant, amount, account_name, original_statement
      ORDER BY row_seq) = 1
  ) LEFT JOIN households USING (household_id)
  WHERE year(txn_ts) IN (2025, 2026)
    AND (list_contains(tracked_accounts, account_name) OR book = 'tracking ' || account_name)
), steps AS (
  SELECT book, household_id, row_seq, merchant, category, NULL::BIGINT AS last_hit, 0 AS hits
  FROM scoped
  UNION ALL
  SELECT book, household_id, row_seq, merchant, arg_min(to_category, override_id), min(override_id),
         hits + 1
  FROM steps JOIN category_overrides USING (household_id)
  WHERE book <> 'without overrides' AND category = from_category
    AND list_contains(merchants, merchant) AND (last_hit IS NULL OR override_id > last_hit)
  GROUP BY book, household_id, row_seq, merchant, hits
), corrected AS (
  SELECT scoped.* REPLACE (steps.category AS category)
  FROM scoped JOIN steps USING (book, household_id, row_seq)
  QUALIFY hits = max(hits) OVER (PARTITION BY book, household_id, row_seq)
), sourced AS (
  SELECT *, coalesce(
    (SELECT arg_min(source_label, rule_id) FROM income_rules r
     WHERE r.household_id = c.household_id AND c.book <> 'without income rules'
       AND (list_bool_or([contains(c.original_statement, part) FOR part IN r.statement_contains])
            OR contains(c.merchant, r.merchant_contains) OR c.merchant = r.merchant_exact)),
    CASE WHEN category IN ('Transfer', 'Credit Card Payment', 'Balance Adjustments')
      THEN '_transfer'
         WHEN category IS NOT NULL
          AND bool_or(amount < 0) OVER (PARTITION BY book, household_id, category)
            THEN '_refund' END,
    category, 'nan') AS source
  FROM corrected c
), flows AS (
  SELECT *, CASE
    WHEN amount IS NULL OR amount = 0 THEN 'ignored'
    WHEN amount > 0 THEN
      CASE source WHEN '_transfer' THEN 'transfer_in' WHEN '_refund' THEN 'refund' ELSE 'income' END
    WHEN category = 'Balance Adjustments'
      OR (category = 'Credit Card Payment'
          AND list_bool_or([contains(lower(merchant), word) FOR word IN card_keywords]))
      OR (category = 'Transfer' AND list_contains(transfer_merchants, merchant))
      OR (category = 'Transfer'
          AND list_bool_or([contains(upper(original_statement), word)
            FOR word IN transfer_keywords]))
      THEN 'transfer_out'
    ELSE 'expense' END AS flow
  FROM sourced
)
SELECT book, row_seq, household_id, txn_ts, strftime(txn_ts, '%Y-%m') AS month, merchant, category,
       account_name, amount, flow,
       CASE WHEN flow IN ('expense', 'refund') THEN -amount END AS spend,
       CASE WHEN flow = 'income' THEN source END AS income_source
FROM flows
