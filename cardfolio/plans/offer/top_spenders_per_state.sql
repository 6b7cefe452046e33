WITH $counted_rows, $eligible_spenders
SELECT customer_id, country, state,
       row_number() OVER (PARTITION BY country, state ORDER BY eligible_spend DESC, customer_id)::INT AS spend_rank,
       eligible_spend::DECIMAL(20,2) AS eligible_spend, round(eligible_spend * 0.03, 2)::DECIMAL(20,2) AS cashback
FROM spenders JOIN dim_customers USING (customer_id)
QUALIFY spend_rank <= 10
