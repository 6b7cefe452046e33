WITH wordings AS (
    SELECT merchant_code, merchant_code_description AS wording, count(*) AS n
    FROM fact_transactions
    WHERE merchant_code IS NOT NULL
    GROUP BY ALL
),
used AS (
    SELECT merchant_code, sum(n) AS transactions, count(wording) AS wordings,
           first(wording ORDER BY wording IS NULL, n DESC, wording) AS usual
    FROM wordings
    GROUP BY merchant_code
)
SELECT coalesce(m.merchant_code, u.merchant_code) AS merchant_code, m.merchant_code IS NOT NULL AS listed,
       coalesce(m.category, 'other') AS category,
       CASE WHEN listed THEN m.merchant_code_description ELSE u.usual END AS description,
       coalesce(u.transactions, 0)::BIGINT AS transactions, coalesce(u.wordings, 0) AS wordings
FROM dim_merchants m FULL JOIN used u ON u.merchant_code = m.merchant_code
