WITH $counted_rows, $customer_segments
SELECT (3 - grouping(country) - grouping(state) - grouping(city))::INT AS geo_level, country, state, city,
       count(*) AS customers, count(*) FILTER (segment = 'HIGH') AS high_customers,
       coalesce(sum(spend), 0)::DECIMAL(20,2) AS spend
FROM segments JOIN dim_customers USING (customer_id)
GROUP BY ROLLUP (country, state, city)
