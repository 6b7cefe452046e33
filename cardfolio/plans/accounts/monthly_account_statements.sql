WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', earliest), date_trunc('month', latest), INTERVAL 1 MONTH))::DATE
               AS statement_month
    FROM (SELECT min(trnx_date) AS earliest, max(trnx_date) AS latest FROM fact_transactions)
),
statements AS (
    SELECT a.account_id, statement_month, count(t.id) AS transactions,
           coalesce(sum(t.trnx_amt), 0)::DECIMAL(20,2) AS spend,
           coalesce(sum(t.fees), 0)::DECIMAL(20,2) AS fees,
           coalesce(sum(t.interest), 0)::DECIMAL(20,2) AS interest,
           coalesce(sum(t.credits), 0)::DECIMAL(20,2) AS credits,
           first(t.previous_balance ORDER BY t.trnx_date, t.id) AS opening_balance
    FROM dim_accounts a
    JOIN months ON statement_month >= date_trunc('month', a.account_start_date)
               AND statement_month <= coalesce(a.account_end_date, DATE '9999-12-31')
    LEFT JOIN (SELECT * FROM fact_transactions WHERE status = 'APPROVED') t
        ON t.account_id = a.account_id AND date_trunc('month', t.trnx_date) = statement_month
    GROUP BY 1, 2
)
SELECT * EXCLUDE (opening_balance), (spend + fees + interest - credits)::DECIMAL(20,2) AS net_charges, opening_balance
FROM statements
