WITH $chunk_records
SELECT column_name, count(*) FILTER (verdict = 'nulls') AS nulls, count(*) FILTER (verdict = 'too_long') AS too_long,
       count(*) FILTER (verdict = 'unparsable') AS unparsable, count(*) FILTER (verdict = 'overflow') AS overflow,
       count(*) FILTER (verdict = 'valid') AS valid
FROM declared LEFT JOIN verdicts USING (column_name)
GROUP BY column_name
