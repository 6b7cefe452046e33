signups AS (
    SELECT DISTINCT *,
           coalesce(length(marital_status) > 20 OR length(customer_contact_no) > 20 OR length(customer_email) > 100
                    OR length(state) > 50 OR length(city) > 50 OR length(country) > 50 OR length(zipcode) > 10, false)
               AS customer_too_long,
           coalesce(length(account_number) > 20 OR length(account_type) > 20, false) AS account_too_long
    FROM incoming_signups
)
