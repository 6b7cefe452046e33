WITH used (table_name, column_name, missing_value) AS (
    SELECT 'dim_accounts', 'customer_id', customer_id FROM dim_accounts
    UNION ALL SELECT 'dim_accounts', 'product_code', product_code::VARCHAR FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', 'account_id', account_id FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'product_code', product_code::VARCHAR FROM fact_transactions
    UNION ALL SELECT 'incoming_signups', 'product_code', product_code::VARCHAR FROM incoming_signups
    UNION ALL SELECT 'incoming_transactions', 'account_id', account_id FROM incoming_transactions
    UNION ALL SELECT 'incoming_transactions', 'product_code', product_code::VARCHAR FROM incoming_transactions
),
known (column_name, missing_value) AS (
    SELECT 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'account_id', account_id FROM dim_accounts
    UNION ALL SELECT 'product_code', product_code::VARCHAR FROM dim_products
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
