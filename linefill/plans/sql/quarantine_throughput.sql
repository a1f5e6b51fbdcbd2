-- Rejected throughput rows with their source values and the rules they broke.
SELECT r.delivery_id, row_number, feed_id, date_text, month_text, year_text, company, pipeline_name, key_point,
       latitude, longitude, direction_of_flow, trade_type, product, throughput, committed_volume, uncommitted_volume,
       nameplate_capacity, available_capacity, reason_for_variance, rules, issue_count
FROM (
    SELECT delivery_id, row_number, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules, count(*) AS issue_count
    FROM throughput_row_errors GROUP BY ALL
) e JOIN throughput_rows r ON r.delivery_id = e.delivery_id AND r.row_no = e.row_number
