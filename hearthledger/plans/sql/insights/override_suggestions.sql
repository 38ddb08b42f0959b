-- uses: ledger_dedup
WITH ballots AS (
  SELECT household_id, merchant, category, count(*) AS txn_count
  FROM ledger_dedup
  WHERE amount < 0 AND merchant IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY household_id, merchant ORDER BY count(*) DESC, category)
    = 1
), tallies AS (
  SELECT merchant, category, count(*) AS votes,
         (sum(count(*)) OVER (PARTITION BY merchant))::BIGINT AS voters
  FROM ballots
  GROUP BY 1, 2
)
SELECT household_id, merchant, b.category AS from_category, t.category AS to_category, txn_count,
       votes,
       voters
FROM ballots b JOIN tallies t USING (merchant)
WHERE voters >= 3 AND votes >= 0.7 * voters AND b.category <> t.category
