WITH $chunk_records,
loadable AS (
    SELECT line_id, trnx_amt, line_id = min(line_id) OVER (PARTITION BY id) AS is_first
    FROM good
    WHERE (account_id IS NULL OR account_id IN (SELECT account_id FROM dim_accounts))
      AND (product_code IS NULL OR product_code IN (SELECT product_code FROM dim_products))
)
SELECT c.batch_no, count(l.line_id) AS records, records - count(g.line_id) AS malformed,
       count(g.line_id) - count(o.line_id) AS orphaned, count(*) FILTER (NOT is_first) AS repeated,
       count(*) FILTER (is_first) AS loaded,
       coalesce(sum(o.trnx_amt) FILTER (is_first), 0)::DECIMAL(20,2) AS loaded_amount
FROM chunk_lines c
LEFT JOIN lines l ON l.line_id = c.line_id
LEFT JOIN good g ON g.line_id = c.line_id
LEFT JOIN loadable o ON o.line_id = c.line_id
GROUP BY c.batch_no
