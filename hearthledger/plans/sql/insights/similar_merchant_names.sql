WITH grams AS (
  SELECT DISTINCT merchant,
         unnest([substr(squeezed, place, 3) FOR place IN range(1, length(squeezed) - 1)]) AS gram
  FROM (SELECT DISTINCT merchant, replace(lower(merchant), ' ', '') AS squeezed FROM ledger_rows)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY merchant) AS size FROM grams
)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.gram = b.gram AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.size, b.size
HAVING similarity >= 0.8
