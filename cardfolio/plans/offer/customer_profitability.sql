WITH $counted_rows,
totals AS (
    SELECT customer_id,
           (coalesce(sum(fees), 0) + coalesce(sum(interest), 0))::DECIMAL(20,2) AS revenue,
           coalesce(sum(credits), 0)::DECIMAL(20,2) AS credits,
           round(coalesce(sum(amount::DECIMAL(24,2) * cashback_pct * 0.01), 0), 2)::DECIMAL(20,2) AS existing_rewards,
           round(coalesce(sum(amount) FILTER (category IN ('shopping', 'travel')), 0) * 0.03, 2)::DECIMAL(20,2)
               AS offer_cost
    FROM counted LEFT JOIN dim_products USING (product_code)
    GROUP BY customer_id
)
SELECT *, (revenue - credits - existing_rewards)::DECIMAL(20,2) AS net_before,
       (net_before - offer_cost)::DECIMAL(20,2) AS net_after, net_before >= 0 AND net_after < 0 AS turns_negative
FROM totals
