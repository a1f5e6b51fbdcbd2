-- Production totals that don't add up, with the component that equals the shortfall.
SELECT delivery_id, row_number, m.month, reported_total, component_sum,
       arg_min(c.field, component_no) FILTER (abs(value - (component_sum - reported_total)) <= 0.0001)
           AS omitted_component
FROM production_row_issues
JOIN production_months m USING (delivery_id, row_number)
JOIN production_cells c USING (delivery_id, row_number)
WHERE severity = 'warning'
GROUP BY ALL
