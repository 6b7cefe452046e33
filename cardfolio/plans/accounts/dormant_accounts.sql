WITH idle AS (
    SELECT a.*, (SELECT max(trnx_date) FROM fact_transactions) AS as_of,
           (SELECT max(trnx_date) FROM fact_transactions t WHERE t.account_id = a.account_id AND status = 'APPROVED')
               AS last_date
    FROM dim_accounts a
)
SELECT account_id, customer_id, product_code, last_date,
       (as_of - coalesce(last_date, account_start_date))::INT AS idle_days,
       (SELECT count(trnx_date) FROM fact_transactions t
        WHERE t.account_id = i.account_id AND status IS DISTINCT FROM 'APPROVED'
          AND (i.last_date IS NULL OR trnx_date > i.last_date)) AS attempts_since
FROM idle i
WHERE (account_end_date IS NULL OR account_end_date > as_of) AND coalesce(idle_days >= 90, true)
