-- uses: category_totals
SELECT household_id, name, month, coalesce(sum(spend), 0) AS total
FROM category_totals
JOIN (SELECT DISTINCT household_id, month FROM spend_rows WHERE category IS NOT NULL)
  USING (household_id)
LEFT JOIN (SELECT *, category AS name FROM spend_rows) USING (household_id, name, month)
GROUP BY 1, 2, 3
