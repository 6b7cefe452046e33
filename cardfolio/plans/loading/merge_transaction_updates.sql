WITH $feed_messages
SELECT t.id, t.trnx_id, if(m.feed_seq IS NULL, t.status, m.status) AS status,
       if(m.feed_seq IS NULL, t.trnx_amt, m.trnx_amt) AS trnx_amt,
       if(m.feed_seq IS NULL, t.trx_timestamp, m.trx_timestamp) AS trx_timestamp,
       if(m.feed_seq IS NULL, 'kept', 'updated') AS action
FROM fact_transactions t
LEFT JOIN current_messages m
    ON m.trnx_id = if(t.status = 'DUPLICATE_BATCH', NULL, t.trnx_id)
   AND m.trx_timestamp > coalesce(t.trx_timestamp, TIMESTAMP '-infinity')
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM fact_transactions) + row_number() OVER (ORDER BY feed_seq),
       trnx_id, status, trnx_amt, trx_timestamp, 'inserted'
FROM current_messages ANTI JOIN fact_transactions USING (trnx_id)
