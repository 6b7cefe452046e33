WITH $counted_rows
SELECT category, sum(amount)::DECIMAL(20,2) AS spend, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE / count(*) AS avg_ticket,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS spend_share
FROM counted
GROUP BY category
