-- uses: valid_exports, export_sightings
SELECT export_id, household_id, count(*) FILTER (sighting_no = 1) AS inserted,
       count(*) FILTER (sighting_no > 1 AND category IS DISTINCT FROM old_category) AS updated,
       count(*) FILTER (sighting_no > 1 AND category IS NOT DISTINCT FROM old_category)
         AS unchanged,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       (sum(inserted) OVER (PARTITION BY household_id ORDER BY export_no))::BIGINT AS stored_rows
FROM valid_exports LEFT JOIN export_sightings USING (export_id, household_id, export_no)
GROUP BY export_id, household_id, export_no
