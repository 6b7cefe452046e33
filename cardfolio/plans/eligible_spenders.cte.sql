spenders AS (
    SELECT customer_id, sum(amount) AS eligible_spend,
           rank() OVER (ORDER BY sum(amount)) - 1 AS lower_spenders,
           count(*) OVER () AS all_spenders,
           1 + 5 * lower_spenders // all_spenders AS score
    FROM eligible
    GROUP BY customer_id
)
