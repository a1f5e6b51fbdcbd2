-- Throughput rows that share their unique key within a delivery.
SELECT delivery_id, row_no AS row_number, 'duplicate_key' AS rule,
       count(*) OVER same_key AS copies, min(row_no) OVER same_key AS first_row_number
FROM throughput_values
WINDOW same_key AS (PARTITION BY delivery_id, unique_key)
QUALIFY copies > 1
