$owned_rows,
counted AS (
    SELECT * FROM owned WHERE trnx_date > as_of - INTERVAL 12 MONTH
),
eligible AS (
    SELECT * FROM counted WHERE category IN ('shopping', 'travel')
)
