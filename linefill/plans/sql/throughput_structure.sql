-- Every throughput delivery with its row count, its structure errors and whether it is its feed's current one.
WITH checked AS (
    SELECT d.*, (SELECT count(*) FROM throughput_rows r WHERE r.delivery_id = d.delivery_id) AS total_rows,
           CASE WHEN headers IS NULL THEN ['file_unreadable'] ELSE list_distinct([
               CASE WHEN list_unique(headers) < len(headers) THEN 'duplicate_headers' END,
               CASE WHEN NOT list_has_all(headers, required_headers) THEN 'missing_headers' END,
               CASE WHEN delivery_id NOT IN (SELECT delivery_id FROM throughput_rows) THEN 'empty_file' END
           ]) END AS structure_errors
    FROM deliveries d JOIN feed_contracts USING (feed_id)
)
SELECT *, len(structure_errors) > 0 AS fatal,
       NOT fatal AND row_number() OVER (PARTITION BY feed_id, len(structure_errors) > 0
                                        ORDER BY retrieved_at DESC, delivery_id DESC) = 1 AS is_current
FROM checked
