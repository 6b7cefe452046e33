SELECT batch_no, date_trunc('month', trnx_date)::DATE AS trnx_month, count(*) AS row_count,
       min(id) AS first_id, max(id) AS last_id, coalesce(sum(trnx_amt), 0)::DECIMAL(20,2) AS amount,
       count(*) FILTER (location_zipcode LIKE '0%') AS leading_zero_zips,
       coalesce(sum(length(merchant_code_description)), 0)::BIGINT AS description_chars
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 275039 + 1 AS batch_no FROM fact_transactions)
GROUP BY 1, 2
