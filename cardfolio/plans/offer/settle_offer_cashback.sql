WITH $trial_purchases,
counted AS (
    SELECT *, date_trunc('month', trnx_date)::DATE AS trnx_month FROM purchases
    WHERE arm = 'offer'
    QUALIFY trnx_id IS NULL OR row_number() OVER (PARTITION BY trnx_id ORDER BY trnx_date, id) = 1
),
earned AS (
    SELECT customer_id, trnx_month, count(*) AS transactions, sum(amount)::DECIMAL(20,2) AS spend,
           round(0.03 * (sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY trnx_month))::DECIMAL(20,2), 2)
               ::DECIMAL(20,2) AS earned_to_date
    FROM counted
    GROUP BY customer_id, trnx_month
),
paid AS (
    SELECT *, greatest(max(earned_to_date) OVER (PARTITION BY customer_id ORDER BY trnx_month), 0) AS paid_to_date
    FROM earned
)
SELECT *, (paid_to_date - lag(paid_to_date, 1, 0) OVER (PARTITION BY customer_id ORDER BY trnx_month))::DECIMAL(20,2)
              AS payout
FROM paid
