-- The lines of the count log that are one JSON object with a string source name and an integer count.
WITH parsed AS MATERIALIZED (SELECT line_id, TRY_CAST(line_text AS JSON) AS entry FROM count_history)
SELECT line_id, entry ->> '$.source_name' AS source_name, TRY_CAST(entry ->> '$.total_rows' AS BIGINT) AS total_rows
FROM parsed
WHERE json_type(entry, '$.source_name') = 'VARCHAR' AND json_type(entry, '$.total_rows') IN ('BIGINT', 'UBIGINT')
