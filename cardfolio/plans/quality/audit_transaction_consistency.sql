WITH paired AS (
    SELECT t.*, a.account_start_date, a.account_end_date, a.product_code AS account_product
    FROM fact_transactions t JOIN dim_accounts a USING (account_id)
)
SELECT id, 'before_opening' AS rule_name, account_id FROM paired WHERE trnx_date < account_start_date
UNION ALL SELECT id, 'after_closing', account_id FROM paired WHERE trnx_date > account_end_date
UNION ALL SELECT id, 'product_mismatch', account_id FROM paired WHERE product_code <> account_product
UNION ALL SELECT id, 'unlisted_merchant', account_id
          FROM fact_transactions ANTI JOIN dim_merchants USING (merchant_code) WHERE merchant_code IS NOT NULL
