WITH $owned_rows,
own AS (
    SELECT customer_id, category, date_trunc('month', trnx_date)::DATE AS trnx_month, sum(amount) AS spend
    FROM owned
    GROUP BY ALL
),
months AS (
    SELECT n.category, n.trnx_month, sum(n.spend)::DECIMAL(20,2) AS spend, count(*) AS customers,
           count(p.customer_id) AS returning_customers
    FROM own n
    LEFT JOIN own p
        ON p.customer_id = n.customer_id AND p.category = n.category AND p.trnx_month = n.trnx_month - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT n.category, n.trnx_month, n.spend, n.customers, p.spend AS prior_spend,
       n.spend::DOUBLE / nullif(p.spend, 0)::DOUBLE - 1 AS growth, n.returning_customers
FROM months n
LEFT JOIN months p ON p.category = n.category AND p.trnx_month = n.trnx_month - INTERVAL 1 YEAR
