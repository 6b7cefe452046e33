WITH $feed_messages
SELECT c.feed_seq AS chargeback_seq, a.feed_seq AS approval_seq, trnx_id, a.account_id,
       a.trnx_amt AS approved_amount, c.trnx_amt AS chargeback_amount,
       ((epoch_us(c.trx_timestamp) - epoch_us(a.trx_timestamp)) // 3600000000)::INT AS hours_between
FROM messages c JOIN messages a USING (trnx_id)
WHERE c.status = 'CHARGEBACK_PROCESSED' AND a.status = 'APPROVED'
  AND c.trx_timestamp BETWEEN a.trx_timestamp AND a.trx_timestamp + INTERVAL 720 HOUR
