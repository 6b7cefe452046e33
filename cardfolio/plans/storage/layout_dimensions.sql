SELECT country, state, city, count(DISTINCT customer_id) AS customers, count(account_id) AS accounts,
       count(account_id) FILTER (account_end_date IS NULL) AS open_accounts
FROM dim_customers LEFT JOIN dim_accounts USING (customer_id)
GROUP BY ALL
