WITH $counted_rows, $eligible_spenders,
months AS (
    SELECT merchant_code, date_trunc('month', trnx_date)::DATE AS trnx_month,
           sum(amount)::DECIMAL(20,2) AS baseline_spend,
           coalesce(sum(amount) FILTER (score = 5), 0)::DECIMAL(20,2) AS heavy_spend
    FROM eligible JOIN spenders USING (customer_id)
    GROUP BY 1, 2
)
SELECT *, round(baseline_spend * 0.03, 2)::DECIMAL(20,2) AS cashback_cost,
       round(heavy_spend * 0.03, 2)::DECIMAL(20,2) AS cannibalized,
       round(sum(heavy_spend) OVER (PARTITION BY merchant_code ORDER BY trnx_month) * 0.03, 2)::DECIMAL(20,2)
           AS cannibalized_to_date
FROM months
