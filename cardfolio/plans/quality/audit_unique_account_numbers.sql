SELECT account_number, count(*) - count(signup_seq) AS stored_rows, count(signup_seq) AS incoming_rows,
       count(DISTINCT account_id) AS accounts, min(signup_seq) AS first_signup_seq
FROM (SELECT * FROM dim_accounts UNION ALL BY NAME SELECT DISTINCT * FROM incoming_signups)
WHERE account_number IS NOT NULL
GROUP BY account_number
HAVING count(*) > 1
