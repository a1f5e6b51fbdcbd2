-- The accepted total and system rows that supply capacity figures.
SELECT *, tidy_key_point AS capacity_basis
FROM accepted_throughput
WHERE report_style = 'total_row' AND tidy_product = 'total' OR report_style = 'system_row' AND tidy_key_point = 'system'
