WITH $feed_messages,
arrivals AS (
    SELECT trnx_id, count(*) AS messages, min(received_at) AS first_received_at FROM messages GROUP BY trnx_id
)
SELECT trnx_id, feed_seq, account_id, status, trnx_amt, trx_timestamp, messages, first_received_at
FROM current_messages JOIN arrivals USING (trnx_id)
