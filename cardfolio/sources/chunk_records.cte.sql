lines AS (
    SELECT *, regexp_full_match(raw_line, '(("([^"]|"")*"|[^",]*),){17}("([^"]|"")*"|[^",]*)') AS is_csv,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
    FROM chunk_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'id,')
),
declared (place, column_name, kind, size) AS (
    VALUES (1, 'id', 'integer', NULL), (2, 'account_id', 'uuid', NULL), (3, 'product_code', 'integer', NULL),
           (4, 'merchant_code', 'text', 50), (5, 'merchant_code_description', 'text', 175),
           (6, 'credit_card_number', 'text', 15), (7, 'trnx_id', 'uuid', NULL), (8, 'trnx_amt', 'decimal', 8),
           (9, 'trnx_date', 'date', NULL), (10, 'trx_timestamp', 'timestamp', NULL),
           (11, 'location_zipcode', 'text', 50), (12, 'ip_address', 'text', 45), (13, 'credit_line', 'text', 50),
           (14, 'fees', 'decimal', 8), (15, 'interest', 'decimal', 8), (16, 'credits', 'decimal', 8),
           (17, 'previous_balance', 'decimal', 10), (18, 'status', 'text', 50)
),
verdicts AS (
    SELECT line_id, column_name,
           CASE WHEN v IS NULL THEN 'nulls'
                WHEN kind = 'text' THEN if(length(v) > size, 'too_long', 'valid')
                WHEN kind = 'uuid' AND regexp_full_match(v, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                    THEN 'valid'
                WHEN kind = 'integer' AND regexp_full_match(v, '-?[0-9]+')
                    THEN if(try_cast(v AS BIGINT) IS NULL, 'overflow', 'valid')
                WHEN kind = 'decimal' AND regexp_full_match(v, '-?[0-9]+([.][0-9][0-9]?)?')
                    THEN if(length(ltrim(split_part(v, '.', 1), '-0')) > size, 'overflow', 'valid')
                WHEN kind IN ('date', 'timestamp') AND regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_cast(v[:10] AS DATE) >= DATE '0001-01-01'
                     AND if(kind = 'date', length(v) = 10,
                            regexp_full_match(v[11:], ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?'))
                    THEN 'valid'
                ELSE 'unparsable' END AS verdict
    FROM (SELECT line_id, unnest(f) AS v, generate_subscripts(f, 1) AS place FROM lines WHERE is_csv)
    JOIN declared USING (place)
),
good_lines AS MATERIALIZED (
    SELECT * FROM lines
    WHERE is_csv AND f[1] IS NOT NULL
      AND line_id NOT IN (SELECT line_id FROM verdicts WHERE verdict NOT IN ('nulls', 'valid'))
),
good AS MATERIALIZED (
    SELECT line_id, batch_no, f[1]::BIGINT AS id, lower(f[2]) AS account_id, f[3]::BIGINT AS product_code,
           f[4] AS merchant_code, f[5] AS merchant_code_description, f[6] AS credit_card_number,
           lower(f[7]) AS trnx_id, f[8]::DECIMAL(10,2) AS trnx_amt, f[9]::DATE AS trnx_date,
           f[10]::TIMESTAMP AS trx_timestamp, f[11] AS location_zipcode, f[12] AS ip_address, f[13] AS credit_line,
           f[14]::DECIMAL(10,2) AS fees, f[15]::DECIMAL(10,2) AS interest, f[16]::DECIMAL(10,2) AS credits,
           f[17]::DECIMAL(12,2) AS previous_balance, f[18] AS status
    FROM good_lines
)
