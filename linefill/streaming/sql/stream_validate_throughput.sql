-- Row counts per delivery once every record has arrived.
WITH faulty AS (
    SELECT delivery_id, row_number FROM throughput_date_issues
    UNION SELECT delivery_id, row_number FROM throughput_label_issues
    UNION SELECT delivery_id, row_number FROM throughput_measure_issues
)
SELECT v.delivery_id, count(*) AS total_rows, count(f.row_number) AS faulty_rows, count(d.row_number) AS duplicate_rows,
       count(*) FILTER (f.row_number IS NULL AND d.row_number IS NULL) AS passed_rows
FROM throughput_values v
LEFT JOIN faulty f ON f.delivery_id = v.delivery_id AND f.row_number = v.row_no
LEFT JOIN throughput_duplicate_keys d ON d.delivery_id = v.delivery_id AND d.row_number = v.row_no
GROUP BY ALL
