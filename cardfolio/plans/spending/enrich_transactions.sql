SELECT t.id, t.account_id, t.product_code, t.merchant_code, t.trnx_amt, t.trnx_date, t.status, t.credit_line,
       c.customer_id, c.country, c.state, c.city, p.product_name, p.credit_line AS credit_limit, p.apr, p.cashback_pct
FROM fact_transactions t
JOIN dim_accounts a ON a.account_id = t.account_id
JOIN dim_customers c ON c.customer_id = a.customer_id
LEFT JOIN dim_products p ON p.product_code = t.product_code
