WITH traced AS (
    SELECT *, status IS NOT DISTINCT FROM 'DUPLICATE_BATCH' AS flagged,
           (SELECT min(o.id) FROM fact_transactions o
            WHERE o.trnx_id = t.trnx_id AND o.status IS DISTINCT FROM 'DUPLICATE_BATCH') AS original_id
    FROM fact_transactions t
)
SELECT id, trnx_id, trnx_amt, original_id,
       CASE WHEN flagged AND original_id IS NOT NULL THEN 'flagged_copy'
            WHEN flagged THEN 'flagged_alone' ELSE 'unflagged_copy' END AS finding
FROM traced
WHERE flagged OR original_id < id
