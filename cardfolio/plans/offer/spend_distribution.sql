WITH $counted_rows, $customer_segments
SELECT category, segment, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       sum(amount)::DECIMAL(20,2) AS spend,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY category), 0)::DOUBLE AS category_share
FROM eligible JOIN segments USING (customer_id)
GROUP BY category, segment
