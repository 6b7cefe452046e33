WITH $account_days,
rolling AS (
    SELECT d.account_id, d.trnx_date, sum(e.amount) AS spend
    FROM days d JOIN days e ON e.account_id = d.account_id AND d.trnx_date - e.trnx_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT account_id, max(spend)::DECIMAL(20,2) AS peak_spend,
       first(trnx_date ORDER BY spend DESC, trnx_date) AS peak_date, credit_line AS credit_limit,
       peak_spend::DOUBLE / nullif(credit_line, 0)::DOUBLE AS peak_ratio,
       count(*) FILTER (spend > credit_line) AS days_over_limit
FROM rolling JOIN dim_accounts USING (account_id) LEFT JOIN dim_products USING (product_code)
GROUP BY account_id, credit_line
