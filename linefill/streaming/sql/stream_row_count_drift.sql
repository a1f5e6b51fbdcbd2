-- The log lines whose count is below their source's line before.
SELECT line_id, source_name, lag(total_rows) OVER (PARTITION BY source_name ORDER BY line_id) AS previous_rows, total_rows
FROM usable_count_lines
QUALIFY total_rows < previous_rows
