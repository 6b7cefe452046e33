WITH $chunk_records
SELECT * FROM good
