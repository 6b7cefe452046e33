WITH $counted_rows,
used AS (
    SELECT customer_id, merchant_code, count(*) OVER (PARTITION BY merchant_code) AS users
    FROM counted
    WHERE merchant_code IS NOT NULL
    GROUP BY customer_id, merchant_code
)
SELECT a.merchant_code AS code_a, b.merchant_code AS code_b, a.users AS customers_a, b.users AS customers_b,
       count(*) AS customers_both,
       (SELECT count(DISTINCT customer_id) FROM used) * count(*) / (a.users * b.users) AS lift
FROM used a JOIN used b ON b.customer_id = a.customer_id AND a.merchant_code < b.merchant_code
GROUP BY 1, 2, 3, 4
