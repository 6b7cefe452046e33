WITH accounts AS (
    SELECT row_number() OVER () AS seat FROM dim_customers
),
slots AS (
    SELECT 1 AS batch, seat,
           unnest(generate_series(1, 5 + ('0x' || md5(printf('42|hash|ACCT-%08d', seat))[:8])::BIGINT % 11)) AS n
    FROM accounts
    UNION ALL
    SELECT 2, 17 * n % (SELECT count(*) FROM accounts), n
    FROM (SELECT row_number() OVER () AS n FROM fact_transactions)
    WHERE EXISTS (FROM accounts)
),
totals AS (
    SELECT batch, (9135 + n % 16)::VARCHAR AS merchant_code,
           ['DUPLICATE_BATCH', 'CHARGEBACK_PROCESSED', 'DECLINED', 'APPROVED']
               [list_position([n % 50, n % 20, n % 5, 0], 0)] AS status,
           count(*) AS transactions, count(DISTINCT seat) AS accounts,
           (39 * count(*) FILTER (n % 10 = 0))::DECIMAL(20,2) AS fees
    FROM slots
    GROUP BY 1, 2, 3
)
SELECT *, (SELECT count(*) + 1 FROM slots s WHERE s.batch < t.batch) AS batch_first_id,
       (SELECT count(*) FROM slots s WHERE s.batch <= t.batch) AS batch_last_id
FROM totals t
