WITH RECURSIVE done AS (
  SELECT * FROM (
    SELECT DISTINCT household_id, account_name, txn_ts, merchant, amount, original_statement
    FROM ledger_rows
  )
  WHERE COLUMNS(*) IS NOT NULL
), sharing AS (
  SELECT household_id, a.account_name AS one, b.account_name AS other, count(*) AS shared,
         min(txn_ts) AS earliest, max(txn_ts) AS latest
  FROM done a JOIN done b USING (household_id, txn_ts, merchant, amount, original_statement)
  WHERE a.account_name <> b.account_name
  GROUP BY 1, 2, 3
), links AS (
  SELECT household_id, unnest([one, other]) AS member, unnest([other, one]) AS neighbour
  FROM sharing s
  WHERE shared >= 3 AND 2 * shared >= (
    SELECT count(*) FROM done d
    WHERE d.household_id = s.household_id AND account_name = one AND txn_ts BETWEEN earliest
      AND latest)
), reach AS (
  SELECT household_id, member AS account_name, member FROM links
  UNION
  SELECT household_id, account_name, neighbour FROM reach JOIN links USING (household_id, member)
)
SELECT household_id, account_name, first(member ORDER BY last_used DESC, member) AS current_name,
       count(*) AS lineage_size,
       coalesce(bool_or(list_contains(tracked_accounts, account_name)), false) AS tracked
FROM reach
JOIN (SELECT household_id, account_name AS member, max(txn_ts) AS last_used FROM done GROUP BY 1, 2)
  USING (household_id, member)
LEFT JOIN households USING (household_id)
GROUP BY 1, 2
