WITH present AS (
  SELECT DISTINCT household_id, account_name FROM ledger_rows WHERE account_name IS NOT NULL
), missing AS (
  SELECT household_id, unnest(list_distinct(tracked_accounts)) AS account_name FROM households
  EXCEPT SELECT * FROM present
)
SELECT household_id, m.account_name, count(p.account_name) AS available_count,
       coalesce(string_agg(p.account_name, '; ' ORDER BY p.account_name), '') AS available
FROM missing m LEFT JOIN present p USING (household_id)
GROUP BY 1, 2
