SELECT merchant_code, date_trunc('month', trnx_date)::DATE AS trnx_month,
       count(*) FILTER (status = 'APPROVED') AS approved,
       count(*) FILTER (status = 'DECLINED') AS declined,
       count(*) FILTER (status = 'CHARGEBACK_PROCESSED') AS chargebacks,
       count(*) FILTER (status = 'DUPLICATE_BATCH') AS duplicates,
       count(*) - approved - declined - chargebacks - duplicates AS other_status,
       coalesce(sum(trnx_amt) FILTER (status = 'CHARGEBACK_PROCESSED'), 0)::DECIMAL(20,2) AS chargeback_amount,
       declined / nullif(approved + declined + chargebacks, 0) AS decline_rate,
       chargebacks / nullif(approved + chargebacks, 0) AS chargeback_rate
FROM fact_transactions
GROUP BY 1, 2
