WITH $feed_messages, $owned_rows,
purchases AS (
    SELECT customer_id, trnx_date, trnx_amt, false AS from_feed FROM owned
    UNION ALL
    SELECT customer_id, trnx_date, trnx_amt, true
    FROM messages
    JOIN dim_accounts USING (account_id)
    JOIN dim_customers USING (customer_id)
    ANTI JOIN fact_transactions USING (trnx_id)
    WHERE status = 'APPROVED' AND trnx_date IS NOT NULL AND trnx_id IS NOT NULL
    QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trnx_id)
)
SELECT customer_id, max(trnx_date) AS last_date, count(*) AS frequency,
       coalesce(sum(trnx_amt), 0)::DECIMAL(20,2) AS monetary, count(*) FILTER (from_feed) AS streamed
FROM purchases
GROUP BY customer_id
