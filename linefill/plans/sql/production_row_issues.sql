-- Errors and warnings of production rows.
SELECT delivery_id, row_number, 'month' AS rule, 'month_label' AS field, 'error' AS severity, NULL::DOUBLE AS difference
FROM production_months WHERE NOT good_month
UNION ALL
SELECT delivery_id, row_number, 'production_metric', field, 'error', NULL
FROM production_months JOIN production_cells USING (delivery_id, row_number)
WHERE good_month AND (value IS NULL OR value < 0)
UNION ALL
SELECT delivery_id, row_number, 'canada_total', 'canada_total', 'error', NULL
FROM production_months WHERE good_month AND NOT has_total
UNION ALL
SELECT delivery_id, row_number, 'canada_total_reconciliation', 'canada_total', 'warning',
       round(component_sum - reported_total, 6)
FROM production_months WHERE good_month AND abs(component_sum - reported_total) > 0.000001
