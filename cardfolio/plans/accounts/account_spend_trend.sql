WITH $counted_rows,
months AS (
    SELECT account_id, date_trunc('month', trnx_date)::DATE AS trnx_month, sum(amount)::DECIMAL(20,2) AS spend
    FROM counted JOIN dim_accounts USING (account_id)
    WHERE account_end_date IS NULL OR account_end_date > as_of
    GROUP BY 1, 2
)
SELECT *, (sum(spend) OVER history)::DECIMAL(20,2) AS running_spend, lag(trnx_month) OVER history AS previous_month,
       (spend - lag(spend) OVER history)::DECIMAL(20,2) AS spend_change
FROM months
WINDOW history AS (PARTITION BY account_id ORDER BY trnx_month)
