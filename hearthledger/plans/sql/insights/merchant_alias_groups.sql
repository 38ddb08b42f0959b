WITH RECURSIVE outflows AS (
  SELECT merchant, trim(regexp_extract(original_statement, '^[^#0-9]*'), ' ') AS stem
  FROM ledger_rows
  WHERE amount < 0 AND merchant <> ''
), stems AS (
  SELECT * FROM (SELECT DISTINCT * FROM outflows WHERE stem <> '')
  QUALIFY count(*) OVER (PARTITION BY stem) <= 20
), links AS (
  SELECT DISTINCT a.merchant AS member, b.merchant AS neighbour FROM stems a
  JOIN stems b USING (stem)
), sizes AS (
  SELECT merchant, count(*) AS txn_count FROM outflows GROUP BY 1
), reach AS (
  SELECT merchant, merchant AS member FROM sizes
  UNION
  SELECT merchant, neighbour FROM reach JOIN links USING (member)
)
SELECT own.merchant, first(member ORDER BY other.txn_count DESC, member) AS canonical,
       count(*) AS group_size, own.txn_count
FROM reach JOIN sizes own ON own.merchant = reach.merchant
JOIN sizes other ON other.merchant = member
GROUP BY own.merchant, own.txn_count
