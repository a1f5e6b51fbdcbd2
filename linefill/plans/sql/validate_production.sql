-- Counts and verdict of every production delivery.
SELECT delivery_id, feed_id, total_rows, passed_rows, rejected_rows, warned_rows, fatal_rule, fatal, is_current
FROM workbook_verdicts WHERE kind = 'production'
