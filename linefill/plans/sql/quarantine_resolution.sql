-- Each rejected row with the first later accepted row of the same key.
SELECT q.delivery_id, q.row_number, q.feed_id, a.delivery_id AS resolved_delivery_id, a.row_no AS resolved_row_number,
       (timezone('UTC', a.retrieved_at)::DATE - timezone('UTC', v.retrieved_at)::DATE)::INT AS days_open
FROM quarantine_throughput q
JOIN throughput_values v ON v.delivery_id = q.delivery_id AND v.row_no = q.row_number
LEFT JOIN accepted_throughput a ON a.feed_id = v.feed_id AND a.unique_key = v.unique_key
                               AND (a.retrieved_at, a.delivery_id) > (v.retrieved_at, v.delivery_id)
QUALIFY row_number() OVER (PARTITION BY q.delivery_id, q.row_number ORDER BY a.retrieved_at, a.delivery_id) = 1
