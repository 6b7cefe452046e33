WITH $counted_rows,
deciles AS (
    SELECT category, sum(amount) AS own,
           1 + 10 * (rank() OVER (PARTITION BY category ORDER BY sum(amount)) - 1)
               // count(*) OVER (PARTITION BY category) AS decile
    FROM eligible
    GROUP BY category, customer_id
)
SELECT category, decile::INT AS decile, count(*) AS customers, min(own)::DECIMAL(20,2) AS min_spend,
       max(own)::DECIMAL(20,2) AS max_spend, sum(own)::DECIMAL(20,2) AS spend,
       (sum(sum(own)) OVER (PARTITION BY category ORDER BY decile DESC))::DOUBLE
           / nullif(sum(sum(own)) OVER (PARTITION BY category), 0)::DOUBLE AS top_share
FROM deciles
GROUP BY category, decile
