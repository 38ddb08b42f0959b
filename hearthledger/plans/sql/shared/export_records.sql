-- uses: ordered_exports
WITH lines AS (
  SELECT export_id, household_id, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS row_no
  FROM (
    SELECT export_id, household_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+')
             AS texts
    FROM ordered_exports
  )
), cut AS (
  SELECT export_id, household_id, row_no,
         [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
          FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
  FROM lines
), named AS (
  SELECT r.export_id, r.household_id, r.row_no, h.fields AS header, len(r.fields) AS width,
         [CASE WHEN field NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan')
               THEN field END FOR field IN r.fields] AS known
  FROM cut r JOIN cut h ON h.export_id = r.export_id AND h.row_no = 0
), texts AS (
  SELECT *, trim(known[list_position(header, 'Date')], ' ') AS date_text,
         trim(known[list_position(header, 'Amount')], ' ') AS amount_text
  FROM named
)
SELECT export_id, row_no, household_id, header, width, date_text, amount_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d)?')
              THEN try_cast(date_text AS TIMESTAMP)
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
              THEN try_strptime(date_text, ['%m/%d/%Y', '%d/%m/%Y'])
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d')
              THEN try_strptime(date_text[:-3] || '20' || date_text[-2:], '%m/%d/%Y')
            WHEN regexp_full_match(date_text, '\d{4}/\d\d?/\d\d?')
              THEN try_strptime(date_text, '%Y/%m/%d')
            WHEN regexp_full_match(date_text, '\d{8}') THEN try_strptime(date_text, '%Y%m%d')
            WHEN regexp_full_match(date_text, '[A-Za-z]+ \d\d?, \d{4}')
              THEN try_strptime(date_text, ['%b %d, %Y', '%B %d, %Y'])
       END AS txn_ts,
       known[list_position(header, 'Merchant')] AS merchant,
       known[list_position(header, 'Category')] AS category,
       known[list_position(header, 'Account')] AS account_name,
       known[list_position(header, 'Original Statement')] AS original_statement,
       CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DECIMAL(18, 2)) END AS amount
FROM texts
