-- uses: feed_rows as raw, classification
SELECT * EXCLUDE (book) FROM classification
