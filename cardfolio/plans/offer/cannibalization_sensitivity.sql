WITH $counted_rows, $eligible_spenders,
cuts AS (
    SELECT top_pct, count(customer_id) AS heavy_customers, min(eligible_spend)::DECIMAL(20,2) AS heavy_floor,
           coalesce(sum(eligible_spend), 0)::DECIMAL(20,2) AS heavy_spend
    FROM (SELECT unnest([1, 5, 10, 20, 30, 50]) AS top_pct)
    LEFT JOIN spenders ON 100 * lower_spenders >= (100 - top_pct) * all_spenders
    GROUP BY top_pct
)
SELECT *,
       round((SELECT coalesce(sum(amount), 0) FROM eligible) * rate_pct * 0.01, 2)::DECIMAL(20,2) AS cashback_cost,
       round(heavy_spend * rate_pct * 0.01, 2)::DECIMAL(20,2) AS cannibalized
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS rate_pct, * FROM cuts)
