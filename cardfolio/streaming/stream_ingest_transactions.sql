WITH $feed_messages
SELECT feed_seq, trnx_id, account_id, trnx_amt, trnx_date, outcome, is_late FROM screened_messages
