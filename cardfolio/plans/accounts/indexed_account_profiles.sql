SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_idx, account_number, product_code, city, state
FROM dim_accounts JOIN dim_customers USING (customer_id)
