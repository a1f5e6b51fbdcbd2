-- Monthly capacity and utilization of every usable delivery.
WITH summed AS (
    SELECT a.delivery_id, a.feed_id, a.date, report_style AS style,
           IF(report_style = 'system_row', 'system', f.key_point) AS capacity_basis,
           sum(throughput_m3_d) AS total, sum(committed_volume_number) AS committed,
           sum(uncommitted_volume_number) AS uncommitted,
           arg_min_null(available_capacity_number, row_no) AS available,
           arg_min_null(tidy_reason_for_variance, row_no) AS reason
    FROM stage_flow f JOIN accepted_throughput a ON a.delivery_id = f.delivery_id AND a.row_no = f.row_number
    WHERE f.product <> 'total'
      AND (report_style <> 'benchmark_point' OR f.key_point = benchmark_point AND available_capacity_number IS NOT NULL)
    GROUP BY ALL
)
SELECT delivery_id, s.feed_id, date, capacity_basis, IF(style = 'system_row', 'system', 'key_point') AS capacity_scope,
       total AS total_throughput_m3_d, total * 6.2898 AS total_throughput_barrels_d,
       IF(style = 'benchmark_point', s.committed, h.committed_volume_number) * 1000 AS committed_volume_m3_d,
       committed_volume_m3_d * 6.2898 AS committed_volume_barrels_d,
       IF(style = 'benchmark_point', s.uncommitted, h.uncommitted_volume_number) * 1000 AS uncommitted_volume_m3_d,
       uncommitted_volume_m3_d * 6.2898 AS uncommitted_volume_barrels_d,
       IF(style = 'system_row', h.available_capacity_number, available) * 1000 AS available_capacity_m3_d,
       available_capacity_m3_d * 6.2898 AS available_capacity_barrels_d,
       nullif(CASE style WHEN 'total_row' THEN reason WHEN 'system_row' THEN h.tidy_reason_for_variance END, '')
           AS reason_for_variance,
       total / nullif(available_capacity_m3_d, 0) AS reported_available_capacity_utilization
FROM summed s
ANTI JOIN check_join_cardinality USING (delivery_id, date, capacity_basis)
LEFT JOIN capacity_helper_rows h USING (delivery_id, date, capacity_basis)
WHERE style <> 'system_row' OR h.row_no IS NOT NULL
