WITH $chunk_records,
sent AS (
    SELECT line_id, record_id, column_name, if(column_name IN ('account_id', 'trnx_id'), lower(v), v) AS v
    FROM (UNPIVOT (SELECT line_id, id AS record_id, coalesce(COLUMNS(* EXCLUDE (line_id, batch_no))::VARCHAR, '')
                   FROM good)
          ON COLUMNS(* EXCLUDE (line_id, record_id)) INTO NAME column_name VALUE v)
),
kept AS (
    SELECT record_id, column_name, if(column_name IN ('account_id', 'trnx_id'), lower(v), v) AS v
    FROM (UNPIVOT (SELECT id AS record_id, coalesce(COLUMNS(*)::VARCHAR, '') FROM fact_transactions)
          ON COLUMNS(* EXCLUDE (record_id)) INTO NAME column_name VALUE v)
)
SELECT line_id, column_name, record_id AS id
FROM sent LEFT JOIN kept USING (record_id, column_name)
WHERE sent.v <> kept.v OR (kept.v IS NULL AND column_name = 'id')
