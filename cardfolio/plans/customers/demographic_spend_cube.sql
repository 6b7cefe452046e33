WITH $counted_rows,
labelled AS (
    SELECT customer_id, category, amount,
           CASE WHEN customer_age BETWEEN 18 AND 29 THEN '18-29'
                WHEN customer_age BETWEEN 30 AND 44 THEN '30-44'
                WHEN customer_age BETWEEN 45 AND 59 THEN '45-59'
                WHEN customer_age BETWEEN 60 AND 120 THEN '60-120'
                ELSE 'unknown' END AS age_band,
           coalesce(nullif(lower(trim(marital_status, ' ')), ''), 'unknown') AS marital_status
    FROM counted JOIN dim_customers USING (customer_id)
)
SELECT age_band, marital_status, category, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       sum(amount)::DECIMAL(20,2) AS spend
FROM labelled
GROUP BY CUBE (age_band, marital_status, category)
HAVING count(*) > 0
