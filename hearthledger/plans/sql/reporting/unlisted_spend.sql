-- uses: category_totals
SELECT s.household_id, month, coalesce(sum(spend) FILTER (name IS NOT NULL), 0) AS top_spend,
       coalesce(sum(spend) FILTER (name IS NULL AND category IS NOT NULL), 0) AS other_spend,
       coalesce(sum(spend) FILTER (category IS NULL), 0) AS uncategorised_spend,
       count(*) FILTER (category IS NULL) AS uncategorised_rows
FROM spend_rows s LEFT JOIN category_totals t ON t.household_id = s.household_id AND name = category
GROUP BY 1, 2
