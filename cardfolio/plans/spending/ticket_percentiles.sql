WITH $counted_rows,
placed AS (
    SELECT category, product_code, trnx_amt,
           count(*) OVER (PARTITION BY category, product_code ORDER BY trnx_amt) AS at_or_below,
           count(*) OVER (PARTITION BY category, product_code) AS n
    FROM counted
    WHERE trnx_amt > 0
)
SELECT category, product_code, count(*) AS transactions,
       min(trnx_amt) FILTER (100 * at_or_below >= 25 * n) AS p25,
       min(trnx_amt) FILTER (100 * at_or_below >= 50 * n) AS p50,
       min(trnx_amt) FILTER (100 * at_or_below >= 75 * n) AS p75,
       min(trnx_amt) FILTER (100 * at_or_below >= 99 * n) AS p99,
       max(trnx_amt) AS max_ticket
FROM placed
GROUP BY category, product_code
