-- Labels of throughput rows that the contract doesn't allow.
SELECT delivery_id, row_no AS row_number, rule, label
FROM tested_labels
WHERE NOT coalesce(list_contains(allowed, label), regexp_matches(label, '[A-Za-z0-9]'))
  AND NOT (rule = 'product' AND label = '')
  AND NOT (rule IN ('direction_of_flow', 'trade_type') AND is_helper)
UNION ALL
SELECT delivery_id, row_no, 'product_helper', tidy_product
FROM throughput_values
WHERE NOT is_helper AND tidy_product IN ('', 'total')
