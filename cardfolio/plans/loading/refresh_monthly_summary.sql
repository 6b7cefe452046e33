WITH $feed_messages,
everything AS (
    SELECT trnx_date, product_code, trnx_amt, status, false AS is_new FROM fact_transactions
    UNION ALL
    SELECT trnx_date, product_code, trnx_amt, status, true
    FROM messages ANTI JOIN fact_transactions USING (trnx_id)
    WHERE trnx_id IS NOT NULL
    QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trnx_id)
),
summary AS (
    SELECT date_trunc('month', trnx_date)::DATE AS trnx_month, product_code, count(*) AS transactions,
           coalesce(sum(trnx_amt), 0)::DECIMAL(20,2) AS spend, count(*) FILTER (is_new) AS added
    FROM everything
    WHERE status = 'APPROVED' AND trnx_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(added) OVER (PARTITION BY trnx_month) > 0 AS refreshed FROM summary
