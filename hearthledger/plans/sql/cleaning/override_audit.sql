-- uses: scoped_rows, override_hits
SELECT override_id, o.household_id, from_category, to_category, count(*) AS rows_hit,
       coalesce(sum(amount), 0) AS amount_hit
FROM scoped_rows JOIN override_hits USING (row_seq) JOIN category_overrides o USING (override_id)
GROUP BY ALL
