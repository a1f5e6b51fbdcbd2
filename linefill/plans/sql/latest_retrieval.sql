-- Each feed with the last retrieval of its file.
SELECT feed_id, source_name, raw_filename, delivery_id, retrieved_at AS date_retrieved_utc, run_id, run_type
FROM feeds LEFT JOIN deliveries USING (feed_id, raw_filename)
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY retrieved_at DESC, delivery_id DESC) = 1
