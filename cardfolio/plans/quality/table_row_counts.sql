SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
