SELECT 'throughput_rows' AS row_table, delivery_id, count(*) AS delivered_rows FROM throughput_rows GROUP BY ALL
UNION ALL SELECT 'production_rows', delivery_id, count(*) FROM production_rows GROUP BY ALL
UNION ALL SELECT 'rail_rows', delivery_id, count(*) FROM rail_rows GROUP BY ALL
UNION ALL SELECT 'sheet_cells', delivery_id, count(*) FROM sheet_cells GROUP BY ALL
