-- uses: spend_rows
WITH matches AS (
  SELECT *,
         CASE WHEN sort_column IN ('Spend', 'Merchant', 'Category', 'Account') THEN sort_column
              ELSE 'Date' END AS sorted_by,
         coalesce(sort_ascending, sorted_by <> 'Date') AS upwards,
         CASE sorted_by WHEN 'Spend' THEN spend WHEN 'Date' THEN txn_date - DATE '2000-01-01' END
           AS number,
         CASE sorted_by WHEN 'Merchant' THEN merchant WHEN 'Category' THEN category
                        WHEN 'Account' THEN account_name END AS label
  FROM (SELECT DISTINCT * FROM view_requests) JOIN spend_rows USING (household_id)
  WHERE CASE request_kind
    WHEN 'search' THEN coalesce(chosen_month, '') IN ('', month)
      AND coalesce(chosen_category, '') IN ('', category)
      AND (coalesce(search_text, '') = '' OR contains(lower(merchant), lower(search_text)))
    WHEN 'category' THEN coalesce(clicked_name, '') IN ('', category)
      AND (coalesce(search_text, '') = '' OR contains(lower(merchant), lower(search_text)))
    WHEN 'merchant' THEN coalesce(chosen_month, '') IN ('', month)
      AND (coalesce(clicked_name, '') = '' OR contains(lower(merchant), lower(clicked_name)))
    END
)
SELECT request_kind, request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY
         CASE WHEN upwards THEN number ELSE -number END,
         (CASE WHEN upwards THEN label END) COLLATE en NULLS LAST,
         (CASE WHEN NOT upwards THEN label END) COLLATE en DESC NULLS LAST,
         flow, row_seq) AS position,
       row_seq, txn_date, merchant, category, account_name, spend
FROM matches
