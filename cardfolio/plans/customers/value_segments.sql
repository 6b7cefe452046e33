WITH $counted_rows, $customer_segments
SELECT customer_id, (r + f + m)::INT AS score_total, coalesce(segment, 'INACTIVE') AS segment
FROM dim_customers LEFT JOIN segments USING (customer_id)
