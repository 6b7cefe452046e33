WITH $feed_messages
SELECT trnx_date, category, count(*) FILTER (status = 'APPROVED') AS transactions,
       coalesce(sum(trnx_amt) FILTER (status = 'APPROVED'), 0)::DECIMAL(20,2) AS spend,
       coalesce(sum(trnx_amt) FILTER (status = 'CHARGEBACK_PROCESSED'), 0)::DECIMAL(20,2) AS charged_back,
       round(spend * 0.03, 2)::DECIMAL(20,2) AS cashback_cost
FROM current_messages JOIN dim_accounts USING (account_id) JOIN dim_merchants USING (merchant_code)
WHERE trnx_date IS NOT NULL AND category IN ('shopping', 'travel')
GROUP BY trnx_date, category
