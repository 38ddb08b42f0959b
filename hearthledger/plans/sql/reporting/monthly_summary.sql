-- uses: feed_rows as raw, months_per_book
SELECT * EXCLUDE (book) FROM months_per_book
