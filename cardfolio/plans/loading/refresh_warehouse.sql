WITH $new_products, $distinct_signups, $feed_messages,
products AS (SELECT product_code FROM dim_products UNION ALL SELECT product_code FROM new_products),
valid_customers AS (SELECT * FROM signups WHERE customer_id IS NOT NULL AND NOT customer_too_long),
customers AS (SELECT customer_id FROM dim_customers UNION SELECT customer_id FROM valid_customers),
valid_accounts AS (
    SELECT * FROM signups
    WHERE account_id IS NOT NULL AND NOT account_too_long
      AND (customer_id IS NULL OR customer_id IN (FROM customers))
      AND (product_code IS NULL OR product_code IN (FROM products))
),
candidates AS (
    SELECT * FROM valid_accounts ANTI JOIN dim_accounts USING (account_id)
    QUALIFY signup_seq = min(signup_seq) OVER (PARTITION BY account_id)
),
accounts AS (
    SELECT account_id FROM dim_accounts
    UNION ALL
    SELECT account_id FROM candidates c ANTI JOIN dim_accounts USING (account_number)
    WHERE NOT EXISTS (FROM candidates e WHERE e.account_number = c.account_number AND e.signup_seq < c.signup_seq)
),
valid_messages AS (
    SELECT * FROM messages
    WHERE trnx_id IS NOT NULL AND NOT too_long
      AND (account_id IS NULL OR account_id IN (FROM accounts))
      AND (product_code IS NULL OR product_code IN (FROM products))
),
counts (table_name, rows_before, offered, valid, rows_after) AS (
    SELECT 'dim_products', (SELECT count(*) FROM dim_products), (SELECT count(*) FROM incoming_products),
           (SELECT count(*) FROM valid_products), (SELECT count(*) FROM products)
    UNION ALL
    SELECT 'dim_customers', (SELECT count(*) FROM dim_customers), (SELECT count(*) FROM signups),
           (SELECT count(*) FROM valid_customers), (SELECT count(*) FROM customers)
    UNION ALL
    SELECT 'dim_accounts', (SELECT count(*) FROM dim_accounts), (SELECT count(*) FROM signups),
           (SELECT count(*) FROM valid_accounts), (SELECT count(*) FROM accounts)
    UNION ALL
    SELECT 'fact_transactions', (SELECT count(*) FROM fact_transactions), (SELECT count(*) FROM messages),
           (SELECT count(*) FROM valid_messages),
           (SELECT count(*) FROM fact_transactions)
               + (SELECT count(DISTINCT trnx_id) FROM valid_messages ANTI JOIN fact_transactions USING (trnx_id))
)
SELECT table_name, rows_before, offered - valid AS invalid, valid - (rows_after - rows_before) AS skipped,
       rows_after - rows_before AS added, rows_after
FROM counts
