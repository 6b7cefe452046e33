WITH $account_days,
starts AS (
    SELECT account_id, trnx_date AS start_date
    FROM days
    QUALIFY coalesce(trnx_date - lag(trnx_date) OVER (PARTITION BY account_id ORDER BY trnx_date) > 7, true)
),
bursts AS (
    SELECT d.account_id, start_date, max(trnx_date) AS end_date, count(*)::INT AS active_days,
           sum(n)::BIGINT AS transactions, sum(amount)::DECIMAL(20,2) AS spend
    FROM days d ASOF JOIN starts s ON d.account_id = s.account_id AND d.trnx_date >= s.start_date
    GROUP BY 1, 2
)
SELECT account_id, (row_number() OVER history)::INT AS burst_no, * EXCLUDE (account_id),
       (start_date - lag(end_date) OVER history)::INT AS gap_days
FROM bursts
WINDOW history AS (PARTITION BY account_id ORDER BY start_date)
