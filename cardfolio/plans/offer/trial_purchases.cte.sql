members AS (
    SELECT * FROM offer_assignments SEMI JOIN dim_customers USING (customer_id)
    QUALIFY assignment_id = min(assignment_id) OVER (PARTITION BY customer_id)
        AND arm IN ('offer', 'control') AND launch_date IS NOT NULL
),
purchases AS (
    SELECT id, trnx_id, customer_id, arm, trnx_date, coalesce(trnx_amt, 0) AS amount
    FROM offer_transactions JOIN dim_accounts USING (account_id) JOIN members USING (customer_id)
    JOIN dim_merchants USING (merchant_code)
    WHERE status = 'APPROVED' AND trnx_date >= launch_date AND category IN ('shopping', 'travel')
)
