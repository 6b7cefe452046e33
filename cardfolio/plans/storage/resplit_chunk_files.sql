WITH records AS (
    SELECT raw_line, row_number() OVER (ORDER BY line_id) - 1 AS earlier,
           ceil(count(*) OVER () / (SELECT 4 * count(DISTINCT batch_no) FROM chunk_lines))::BIGINT AS size
    FROM chunk_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'id,')
)
SELECT earlier // size + 1 AS chunk_no, earlier % size + 1 AS row_in_chunk, raw_line FROM records
