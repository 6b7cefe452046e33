WITH $counted_rows, $customer_segments
SELECT customer_id, r::INT AS r_score, f::INT AS f_score, m::INT AS m_score, concat(r, f, m) AS rfm_code
FROM segments
