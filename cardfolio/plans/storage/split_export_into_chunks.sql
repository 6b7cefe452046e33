SELECT id, (row_number() OVER (ORDER BY id) - 1) // 275039 + 1 AS batch_no,
       (row_number() OVER (ORDER BY id) - 1) % 275039 + 1 AS row_in_chunk,
       nullif(credit_card_number, '') AS credit_card_number, nullif(location_zipcode, '') AS location_zipcode,
       nullif(merchant_code_description, '') AS merchant_code_description, fees::VARCHAR AS fees
FROM fact_transactions
