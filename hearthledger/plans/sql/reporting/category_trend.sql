-- uses: category_totals, monthly_summary
SELECT household_id, name, month, coalesce(sum(spend), 0) AS total, rank AS series_rank,
       rank <= 5 AS shown
FROM category_totals
JOIN monthly_summary USING (household_id)
LEFT JOIN (SELECT *, category AS name FROM spend_rows) USING (household_id, name, month)
GROUP BY household_id, name, month, rank
