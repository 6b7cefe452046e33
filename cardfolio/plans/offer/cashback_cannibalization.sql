WITH $counted_rows, $customer_segments, $eligible_spenders
SELECT category, segment, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       sum(amount)::DECIMAL(20,2) AS baseline_spend,
       count(DISTINCT customer_id) FILTER (score = 5) AS heavy_customers,
       coalesce(sum(amount) FILTER (score = 5), 0)::DECIMAL(20,2) AS heavy_spend,
       round(baseline_spend * 0.03, 2)::DECIMAL(20,2) AS cashback_cost,
       round(heavy_spend * 0.03, 2)::DECIMAL(20,2) AS cannibalized
FROM eligible JOIN segments USING (customer_id) JOIN spenders USING (customer_id)
GROUP BY category, segment
