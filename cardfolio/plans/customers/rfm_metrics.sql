WITH $counted_rows
SELECT customer_id, max(trnx_date) AS last_date, (as_of - max(trnx_date))::INT AS recency,
       count(*) AS frequency, sum(amount)::DECIMAL(20,2) AS monetary
FROM counted
GROUP BY customer_id, as_of
