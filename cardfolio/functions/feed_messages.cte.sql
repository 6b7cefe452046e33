messages AS (
    SELECT DISTINCT *,
           coalesce(length(merchant_code) > 50 OR length(merchant_code_description) > 175
                    OR length(credit_card_number) > 15 OR length(location_zipcode) > 50 OR length(ip_address) > 45
                    OR length(credit_line) > 50 OR length(status) > 50, false) AS too_long,
           coalesce(epoch_us(received_at) - epoch_us(trx_timestamp) > 86400000000, false) AS is_late
    FROM incoming_transactions
),
screened_messages AS (
    SELECT *,
           CASE WHEN trnx_id IS NULL THEN 'null_key'
                WHEN too_long THEN 'too_long'
                WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts)
                    THEN 'unknown_account'
                WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products)
                    THEN 'unknown_product'
                ELSE 'landed' END AS outcome
    FROM messages
),
current_messages AS (
    SELECT * FROM messages
    WHERE trnx_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trnx_id ORDER BY trx_timestamp DESC NULLS LAST, feed_seq DESC) = 1
)
