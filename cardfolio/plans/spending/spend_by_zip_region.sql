WITH $counted_rows,
located AS (
    SELECT *, nullif(regexp_extract(location_zipcode, '^ *([0-9]{5})(-[0-9]{4})? *$', 1), '')::INT AS zip
    FROM counted
)
SELECT CASE WHEN zip IS NULL THEN 'unknown'
            WHEN zip BETWEEN 10001 AND 10483 THEN 'NY'
            WHEN zip BETWEEN 27001 AND 27800 THEN 'NC'
            WHEN zip BETWEEN 75001 AND 75999 THEN 'TX'
            WHEN zip BETWEEN 1001 AND 2200 THEN 'MA'
            WHEN zip BETWEEN 85001 AND 85500 THEN 'AZ'
            ELSE 'elsewhere' END AS zip_region,
       category, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       count(DISTINCT zip) AS zipcodes, sum(amount)::DECIMAL(20,2) AS spend
FROM located
GROUP BY 1, 2
