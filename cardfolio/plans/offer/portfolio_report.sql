WITH $counted_rows, $eligible_spenders,
report AS (
    SELECT grouping(t.product_code) = 1 AS is_total, t.product_code,
           coalesce(sum(amount), 0) AS spend,
           coalesce(sum(amount) FILTER (category IN ('shopping', 'travel')), 0) AS eligible_spend,
           coalesce(sum(amount) FILTER (category IN ('shopping', 'travel') AND score = 5), 0) AS heavy_spend,
           coalesce(sum(fees), 0) + coalesce(sum(interest), 0) AS revenue,
           coalesce(sum(amount::DECIMAL(24,2) * cashback_pct * 0.01), 0) AS rewards
    FROM counted t
    LEFT JOIN spenders USING (customer_id)
    LEFT JOIN dim_products p ON p.product_code = t.product_code
    GROUP BY ROLLUP (t.product_code)
)
SELECT is_total, product_code, spend::DECIMAL(20,2) AS spend, eligible_spend::DECIMAL(20,2) AS eligible_spend,
       revenue::DECIMAL(20,2) AS revenue, round(rewards, 2)::DECIMAL(20,2) AS existing_rewards,
       round(eligible_spend * 0.03, 2)::DECIMAL(20,2) AS cashback_cost,
       round(heavy_spend * 0.03, 2)::DECIMAL(20,2) AS cannibalized,
       cannibalized::DOUBLE / nullif(revenue, 0)::DOUBLE AS cannibalized_share
FROM report
