-- uses: income_by_source
SELECT household_id, name, month, coalesce(sum(amount), 0) AS total
FROM income_by_source
JOIN (SELECT DISTINCT household_id, month FROM income_rows) USING (household_id)
LEFT JOIN (SELECT *, income_source AS name FROM income_rows) USING (household_id, name, month)
GROUP BY 1, 2, 3
