WITH uses AS (
    SELECT *, trx_timestamp - lag(trx_timestamp) OVER (PARTITION BY credit_card_number ORDER BY trx_timestamp)
                  >= INTERVAL 5 MINUTE AS is_break
    FROM incoming_transactions
    WHERE status IN ('APPROVED', 'DECLINED')
      AND credit_card_number IS NOT NULL AND trnx_id IS NOT NULL AND trx_timestamp IS NOT NULL
)
SELECT credit_card_number, min(trx_timestamp) AS run_start, max(trx_timestamp) AS run_end,
       count(DISTINCT trnx_id) AS transactions, count(DISTINCT trnx_id) FILTER (status = 'DECLINED') AS declined
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY credit_card_number ORDER BY trx_timestamp) AS run
      FROM uses)
GROUP BY credit_card_number, run
HAVING transactions >= 4
