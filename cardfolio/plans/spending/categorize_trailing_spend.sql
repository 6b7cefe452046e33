WITH $counted_rows
SELECT id, customer_id, merchant_code, trnx_date, as_of, amount::DECIMAL(10,2) AS amount, category
FROM counted
