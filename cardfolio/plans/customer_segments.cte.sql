rfm AS (
    SELECT customer_id, sum(amount) AS spend,
           1 + 5 * (rank() OVER (ORDER BY max(trnx_date)) - 1) // count(*) OVER () AS r,
           1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER () AS f,
           1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER () AS m
    FROM counted
    GROUP BY customer_id
),
segments AS (
    SELECT *, CASE WHEN r + f + m >= 10 THEN 'HIGH' ELSE 'LOW' END AS segment FROM rfm
)
