WITH $chunk_records
SELECT id, batch_no, account_id, trnx_amt, trnx_date, location_zipcode, status
FROM good
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
