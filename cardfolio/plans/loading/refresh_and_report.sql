WITH $feed_messages,
loaded AS (
    SELECT account_id, merchant_code, trnx_amt, trnx_date, status, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT account_id, merchant_code, trnx_amt, trnx_date, status, true
    FROM screened_messages ANTI JOIN fact_transactions USING (trnx_id)
    WHERE outcome = 'landed'
    QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trnx_id)
),
eligible AS (
    SELECT customer_id, category, trnx_date, coalesce(trnx_amt, 0) AS amount, is_added
    FROM loaded JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
    JOIN dim_merchants USING (merchant_code)
    WHERE status = 'APPROVED' AND category IN ('shopping', 'travel')
      AND trnx_date > (SELECT max(trnx_date) - INTERVAL 12 MONTH FROM loaded)
),
spenders AS (
    SELECT customer_id, 5 * (rank() OVER (ORDER BY sum(amount)) - 1) >= 4 * count(*) OVER () AS is_heavy
    FROM eligible
    GROUP BY customer_id
)
SELECT date_trunc('month', trnx_date)::DATE AS trnx_month, category, count(*) AS transactions,
       count(*) FILTER (is_added) AS added, sum(amount)::DECIMAL(20,2) AS baseline_spend,
       coalesce(sum(amount) FILTER (is_heavy), 0)::DECIMAL(20,2) AS heavy_spend
FROM eligible JOIN spenders USING (customer_id)
GROUP BY ALL
