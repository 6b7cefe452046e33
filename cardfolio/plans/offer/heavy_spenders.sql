WITH $counted_rows, $eligible_spenders
SELECT customer_id,
       coalesce(sum(amount) FILTER (category = 'shopping'), 0)::DECIMAL(20,2) AS shopping_spend,
       coalesce(sum(amount) FILTER (category = 'travel'), 0)::DECIMAL(20,2) AS travel_spend,
       sum(amount)::DECIMAL(20,2) AS eligible_spend, score::INT AS score, score = 5 AS is_heavy
FROM eligible JOIN spenders USING (customer_id)
GROUP BY customer_id, score
