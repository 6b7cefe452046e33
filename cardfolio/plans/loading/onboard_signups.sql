WITH $distinct_signups,
checked AS (
    SELECT *,
           CASE WHEN customer_id IS NULL OR account_id IS NULL THEN 'null_key'
                WHEN customer_too_long OR account_too_long THEN 'too_long'
                WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products)
                    THEN 'unknown_product' END AS fault
    FROM signups
),
holders AS (
    SELECT account_id, account_number, NULL AS since FROM dim_accounts
    UNION ALL SELECT account_id, account_number, signup_seq FROM checked WHERE fault IS NULL
),
decided AS (
    SELECT signup_seq, customer_id, account_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN EXISTS (FROM holders h
                             WHERE h.account_id = s.account_id AND coalesce(h.since < s.signup_seq, true))
                    THEN 'account_exists'
                WHEN EXISTS (FROM holders h
                             WHERE h.account_number = s.account_number AND coalesce(h.since < s.signup_seq, true))
                    THEN 'number_taken'
                ELSE 'loaded' END AS outcome
    FROM checked s
)
SELECT *, outcome = 'loaded' AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
          AND signup_seq = min(signup_seq) OVER (PARTITION BY customer_id, outcome) AS new_customer
FROM decided
