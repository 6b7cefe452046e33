SELECT date_trunc('month', trnx_date)::DATE AS trnx_month, status, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts, coalesce(sum(trnx_amt), 0)::DECIMAL(20,2) AS amount,
       min(trnx_date) AS first_date, max(trnx_date) AS last_date
FROM fact_transactions
GROUP BY 1, 2
