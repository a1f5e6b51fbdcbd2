-- The volume of the rejected product rows behind each capacity figure, beside the figure as published.
WITH rejected AS (
    SELECT v.feed_id, date_trunc('month', date)::DATE AS date, v.delivery_id, throughput_number,
           IF(report_style = 'system_row', 'system', tidy_key_point) AS capacity_basis,
           coalesce(throughput_number >= 0, false) AS known,
           row_number() OVER (PARTITION BY v.delivery_id, unique_key, known ORDER BY row_no) = 1 AS is_first
    FROM throughput_values v
    JOIN usable_throughput_deliveries USING (delivery_id)
    SEMI JOIN throughput_row_errors e ON e.delivery_id = v.delivery_id AND e.row_number = v.row_no
    WHERE is_current AND NOT is_helper AND v.date IS NOT NULL
      AND (report_style <> 'benchmark_point' OR tidy_key_point = benchmark_point)
), withheld AS (
    SELECT feed_id, date, capacity_basis, delivery_id, count(*) AS rejected_rows,
           count(*) FILTER (NOT known) AS unknown_rows,
           coalesce(sum(throughput_number * 1000) FILTER (known AND is_first), 0) AS withheld_m3_d
    FROM rejected GROUP BY ALL
)
SELECT withheld.*, total_throughput_m3_d AS published_m3_d,
       reported_available_capacity_utilization AS published_utilization,
       (total_throughput_m3_d + withheld_m3_d) / nullif(available_capacity_m3_d, 0) AS restored_utilization
FROM withheld LEFT JOIN stage_capacity USING (feed_id, date, capacity_basis, delivery_id)
