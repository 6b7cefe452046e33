SELECT table_name, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_products', 'product_code', product_code::VARCHAR FROM dim_products
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_accounts', 'account_id', account_id FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', 'id', id::VARCHAR FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'trnx_id', trnx_id FROM fact_transactions
    UNION ALL SELECT 'incoming_products', 'product_code', product_code::VARCHAR FROM incoming_products
    UNION ALL SELECT 'incoming_signups', 'account_id', account_id FROM incoming_signups
    UNION ALL SELECT 'incoming_transactions', 'trnx_id', trnx_id FROM incoming_transactions
) AS all_keys (table_name, column_name, key_value)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
