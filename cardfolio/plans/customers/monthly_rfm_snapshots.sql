WITH $owned_rows,
snapshots AS (
    SELECT last_day(as_of - to_months(back::INT)) AS snapshot_date
    FROM (SELECT as_of, unnest(range(1, 13)) AS back FROM reporting)
),
totals AS (
    SELECT snapshot_date, customer_id, max(trnx_date) AS last_date, count(*) AS frequency, sum(amount) AS monetary
    FROM snapshots JOIN owned ON date_diff('month', trnx_date, snapshot_date) BETWEEN 0 AND 11
    GROUP BY ALL
),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date) AS n,
           3 + 5 * (rank() OVER (PARTITION BY snapshot_date ORDER BY last_date) - 1) // n
             + 5 * (rank() OVER (PARTITION BY snapshot_date ORDER BY frequency) - 1) // n
             + 5 * (rank() OVER (PARTITION BY snapshot_date ORDER BY monetary) - 1) // n AS score
    FROM totals
)
SELECT snapshot_date, customer_id, (snapshot_date - last_date)::INT AS recency, frequency,
       monetary::DECIMAL(20,2) AS monetary, CASE WHEN score >= 10 THEN 'HIGH' ELSE 'LOW' END AS segment
FROM scored
