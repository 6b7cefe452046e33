WITH charges AS (
    SELECT * FROM fact_transactions
    WHERE status = 'APPROVED' AND trnx_amt > 0 AND trnx_id IS NOT NULL AND account_id IS NOT NULL
      AND merchant_code IS NOT NULL AND trx_timestamp IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY trnx_id)
)
SELECT id, lag(id) OVER alike AS previous_id, account_id, trnx_amt,
       epoch_us(trx_timestamp) - epoch_us(lag(trx_timestamp) OVER alike) AS gap_micros
FROM charges
WINDOW alike AS (PARTITION BY account_id, merchant_code, trnx_amt ORDER BY trx_timestamp, id)
QUALIFY gap_micros <= 300000000
