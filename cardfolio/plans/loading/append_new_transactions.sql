WITH $feed_messages,
unseen AS (
    SELECT * FROM screened_messages ANTI JOIN fact_transactions USING (trnx_id)
    WHERE outcome = 'landed'
    QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trnx_id)
)
SELECT (SELECT coalesce(max(id), 0) FROM fact_transactions) + row_number() OVER (ORDER BY feed_seq) AS id,
       feed_seq, trnx_id, account_id, product_code, trnx_amt, trnx_date, status
FROM unseen
