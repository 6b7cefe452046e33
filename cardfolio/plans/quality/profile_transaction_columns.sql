WITH counted AS (
    SELECT column_name, v, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fact_transactions) ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM fact_transactions) AS row_count,
       ((SELECT count(*) FROM fact_transactions) - coalesce(sum(n), 0))::BIGINT AS nulls,
       count(v) AS distinct_values, coalesce(max(n), 0) AS top_value_rows,
       (max(length(v)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE fact_transactions) LEFT JOIN counted USING (column_name)
GROUP BY column_name
