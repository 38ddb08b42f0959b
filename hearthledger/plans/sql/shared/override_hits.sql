WITH RECURSIVE steps AS (
  SELECT row_seq, household_id, merchant, category, NULL::BIGINT AS last_hit, 0 AS hits
  FROM ledger_rows
  UNION ALL
  SELECT row_seq, household_id, merchant, arg_min(to_category, override_id), min(override_id),
         hits + 1
  FROM steps JOIN category_overrides USING (household_id)
  WHERE category = from_category AND list_contains(merchants, merchant)
    AND (last_hit IS NULL OR override_id > last_hit)
  GROUP BY row_seq, household_id, merchant, hits
)
SELECT row_seq, last_hit AS override_id, category AS new_category FROM steps WHERE hits > 0
