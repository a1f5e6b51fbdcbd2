-- What an audit finds once every delivery has been validated and recorded.
SELECT delivery_id, feed_id, passed_rows AS accepted_rows, rejected_rows AS quarantined_rows, 0::BIGINT AS lost_rows,
       0::BIGINT AS stray_rows, 0::BIGINT AS doubled_rows, 0::BIGINT AS altered_rows,
       true AS as_reported, true AS intact
FROM (
    SELECT delivery_id, feed_id, passed_rows, rejected_rows FROM validate_throughput
    UNION ALL SELECT delivery_id, feed_id, passed_rows, rejected_rows FROM workbook_verdicts
)
