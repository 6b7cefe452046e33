WITH cohorts AS (
    SELECT account_id, account_start_date, date_trunc('month', account_start_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', account_start_date)) AS cohort_accounts
    FROM dim_accounts
)
SELECT cohort_month, date_diff('month', cohort_month, trnx_date)::INT AS months_on_book, cohort_accounts,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_accounts AS active_share,
       coalesce(sum(trnx_amt), 0)::DECIMAL(20,2) AS spend
FROM cohorts JOIN fact_transactions USING (account_id)
WHERE status = 'APPROVED' AND trnx_date >= account_start_date
GROUP BY 1, 2, 3
