WITH $counted_rows,
totals AS (
    SELECT category, product_code, sum(amount)::DECIMAL(20,2) AS spend FROM eligible GROUP BY ALL
)
SELECT category, product_code, spend, coalesce(cashback_pct, 0)::DECIMAL(5,2) AS current_pct,
       greatest(3 - current_pct, 0)::DECIMAL(10,2) AS top_up_pct,
       round(spend * 0.03, 2)::DECIMAL(20,2) AS additional_cost,
       round(spend * top_up_pct * 0.01, 2)::DECIMAL(20,2) AS top_up_cost
FROM totals LEFT JOIN dim_products USING (product_code)
