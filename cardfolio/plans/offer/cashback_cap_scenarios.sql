WITH $counted_rows, $eligible_spenders,
months AS (
    SELECT customer_id, sum(amount) * 0.03 AS earned, unnest([5, 10, 25, 50, 100]) AS monthly_cap
    FROM eligible
    GROUP BY customer_id, date_trunc('month', trnx_date)
)
SELECT monthly_cap, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (earned > monthly_cap) AS capped_customers,
       round(sum(least(earned, monthly_cap)), 2)::DECIMAL(20,2) AS cashback_cost,
       round(coalesce(sum(least(earned, monthly_cap)) FILTER (score = 5), 0), 2)::DECIMAL(20,2) AS cannibalized,
       (round(sum(earned), 2) - cashback_cost)::DECIMAL(20,2) AS saving
FROM months JOIN spenders USING (customer_id)
GROUP BY monthly_cap
