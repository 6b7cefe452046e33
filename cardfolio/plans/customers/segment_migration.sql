WITH $owned_rows,
totals AS (
    SELECT customer_id, trnx_date > as_of - INTERVAL 12 MONTH AS is_later,
           max(trnx_date) AS last_date, count(*) AS frequency, sum(amount) AS spend
    FROM owned
    WHERE trnx_date > as_of - INTERVAL 24 MONTH
    GROUP BY ALL
),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY is_later) AS n,
           3 + 5 * (rank() OVER (PARTITION BY is_later ORDER BY last_date) - 1) // n
             + 5 * (rank() OVER (PARTITION BY is_later ORDER BY frequency) - 1) // n
             + 5 * (rank() OVER (PARTITION BY is_later ORDER BY spend) - 1) // n AS score
    FROM totals
)
SELECT CASE WHEN e.score >= 10 THEN 'HIGH' WHEN e.score < 10 THEN 'LOW' ELSE 'INACTIVE' END AS from_segment,
       CASE WHEN l.score >= 10 THEN 'HIGH' WHEN l.score < 10 THEN 'LOW' ELSE 'INACTIVE' END AS to_segment,
       count(*) AS customers,
       coalesce(sum(e.spend), 0)::DECIMAL(20,2) AS earlier_spend,
       coalesce(sum(l.spend), 0)::DECIMAL(20,2) AS later_spend
FROM dim_customers c
LEFT JOIN scored e ON e.customer_id = c.customer_id AND NOT e.is_later
LEFT JOIN scored l ON l.customer_id = c.customer_id AND l.is_later
GROUP BY 1, 2
