days AS (
    SELECT account_id, trnx_date, count(*) AS n, coalesce(sum(trnx_amt), 0) AS amount
    FROM fact_transactions
    WHERE status = 'APPROVED' AND account_id IS NOT NULL AND trnx_date IS NOT NULL
    GROUP BY ALL
)
