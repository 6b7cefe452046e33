WITH $feed_messages
SELECT date_trunc('hour', trx_timestamp) AS hour_start, product_code, count(*) AS messages,
       count(*) FILTER (status = 'APPROVED') AS approved, count(*) FILTER (status = 'DECLINED') AS declined,
       count(*) FILTER (status = 'CHARGEBACK_PROCESSED') AS chargebacks, count(*) FILTER (is_late) AS late_messages
FROM messages
WHERE trx_timestamp IS NOT NULL
GROUP BY 1, 2
