WITH $counted_rows, $eligible_spenders,
earlier AS (
    SELECT customer_id, sum(amount) AS earlier_spend
    FROM owned
    WHERE category IN ('shopping', 'travel')
      AND trnx_date > as_of - INTERVAL 24 MONTH AND trnx_date <= as_of - INTERVAL 12 MONTH
    GROUP BY customer_id
),
compared AS (
    SELECT *, greatest(eligible_spend - greatest(earlier_spend, 0), 0) AS growth
    FROM spenders LEFT JOIN earlier USING (customer_id)
)
SELECT score::INT AS score, count(*) AS customers, count(*) FILTER (growth > 0) AS growing_customers,
       sum(eligible_spend)::DECIMAL(20,2) AS eligible_spend, sum(growth)::DECIMAL(20,2) AS growth_spend,
       round(sum(eligible_spend) * 0.03, 2)::DECIMAL(20,2) AS cashback_cost,
       round(sum(growth) * 0.03, 2)::DECIMAL(20,2) AS growth_only_cost
FROM compared
GROUP BY score
