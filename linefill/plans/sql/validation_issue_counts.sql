-- Issues of all sources per delivery and rule.
WITH issues AS (
    SELECT delivery_id, row_number, rule FROM throughput_row_errors
    UNION ALL SELECT delivery_id, NULL, unnest(structure_errors) FROM throughput_structure
    UNION ALL SELECT delivery_id, NULL, 'row_count_decrease' FROM validate_throughput WHERE warned_rows > 0
    UNION ALL SELECT delivery_id, NULL, unnest([fatal_rule, IF(assumed, 'report_date_assumed', NULL),
                                                IF(decreased, 'row_count_decrease', NULL)]) FROM workbook_verdicts
    UNION ALL SELECT delivery_id, row_number, rule
    FROM (SELECT * FROM production_row_issues UNION ALL BY NAME SELECT * FROM rail_row_checks)
    JOIN workbook_structure USING (delivery_id) WHERE structure_error IS NULL
)
SELECT delivery_id, feed_id, rule,
       IF(rule IN ('row_count_decrease', 'report_date_assumed', 'canada_total_reconciliation'), 'warning', 'error')
           AS severity,
       count(*) AS issue_count, count(DISTINCT row_number) AS row_count,
       nullif(array_to_string(list_sort(list_distinct(list(row_number)))[:3], ','), '') AS example_rows
FROM issues JOIN deliveries USING (delivery_id)
WHERE rule IS NOT NULL
GROUP BY delivery_id, feed_id, rule
