-- All errors on the rows of throughput deliveries that aren't fatal.
SELECT * FROM (
    SELECT delivery_id, row_number, rule FROM throughput_date_issues
    UNION ALL SELECT delivery_id, row_number, rule FROM throughput_label_issues
    UNION ALL SELECT delivery_id, row_number, rule FROM throughput_measure_issues
    UNION ALL SELECT delivery_id, row_number, rule FROM throughput_duplicate_keys
) SEMI JOIN usable_throughput_deliveries USING (delivery_id)
