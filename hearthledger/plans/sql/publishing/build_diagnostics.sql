-- uses: build_check
WITH RECURSIVE built AS (
  SELECT household_id, export_id, empty_warning, tracked_accounts
  FROM build_check LEFT JOIN households USING (household_id)
  WHERE status = 'ok'
), steps AS (
  SELECT household_id, row_seq, r.merchant, r.category, NULL::BIGINT AS last_hit
  FROM raw r JOIN classification USING (book, household_id, row_seq)
  JOIN built USING (household_id, export_id)
  UNION ALL
  SELECT household_id, row_seq, merchant, arg_min(to_category, override_id), min(override_id)
  FROM steps JOIN category_overrides USING (household_id)
  WHERE category = from_category AND list_contains(merchants, merchant)
    AND (last_hit IS NULL OR override_id > last_hit)
  GROUP BY household_id, row_seq, merchant
), findings AS (
  SELECT household_id, 0 AS part, 'failed' AS kind, status AS subject
  FROM build_check WHERE status <> 'ok'
  UNION ALL BY NAME
  SELECT household_id, 1 AS part, list_position(tracked_accounts, subject) AS place,
         'missing_account' AS kind, subject,
         (SELECT coalesce(string_agg(DISTINCT account_name, '; ' ORDER BY account_name), '')
          FROM export_load l WHERE l.export_id = t.export_id) AS detail
  FROM (SELECT *, unnest(list_distinct(tracked_accounts)) AS subject FROM built) t
  WHERE NOT EXISTS (FROM export_load l WHERE l.export_id = t.export_id AND account_name = subject)
  UNION ALL BY NAME
  SELECT household_id, 2 AS part, 'empty_scope' AS kind FROM built WHERE empty_warning
  UNION ALL BY NAME
  SELECT o.household_id, 3 AS part, 'override' AS kind, from_category AS subject,
         to_category AS detail, override_id, count(*) AS rows_hit
  FROM steps JOIN category_overrides o ON override_id = last_hit
  GROUP BY ALL
)
SELECT household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY part, place, override_id) AS position,
       export_id, kind, subject, detail, override_id, rows_hit
FROM findings JOIN latest_export USING (household_id)
