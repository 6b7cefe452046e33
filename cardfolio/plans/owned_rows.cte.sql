reporting AS (
    SELECT max(trnx_date) AS as_of FROM fact_transactions
),
owned AS (
    SELECT t.*, c.customer_id, coalesce(t.trnx_amt, 0) AS amount, coalesce(m.category, 'other') AS category,
           (SELECT as_of FROM reporting) AS as_of
    FROM fact_transactions t
    JOIN dim_accounts a ON a.account_id = t.account_id
    JOIN dim_customers c ON c.customer_id = a.customer_id
    LEFT JOIN dim_merchants m ON m.merchant_code = t.merchant_code
    WHERE t.status = 'APPROVED' AND t.trnx_date IS NOT NULL
)
