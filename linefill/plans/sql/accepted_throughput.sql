-- The throughput rows that pass validation.
SELECT v.*, u.is_current
FROM throughput_values v
JOIN usable_throughput_deliveries u USING (delivery_id)
ANTI JOIN throughput_row_errors e ON e.delivery_id = v.delivery_id AND e.row_number = v.row_no
