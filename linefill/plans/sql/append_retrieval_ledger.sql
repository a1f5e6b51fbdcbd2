-- The ledger with the saved files of a known run type added.
SELECT origin, entry_id, source_name, e.raw_filename, date_retrieved_utc, run_id, run_type
FROM (
    SELECT 'ledger' AS origin, delivery_id AS entry_id, feed_id, raw_filename, retrieved_at AS date_retrieved_utc,
           run_id, run_type
    FROM deliveries
    UNION ALL
    SELECT 'landed', file_id, feed_id, raw_filename, landed_at, run_id, run_type
    FROM landed_files WHERE file_bytes IS NOT NULL AND run_type IN ('forced', 'scheduled')
) e JOIN feeds USING (feed_id)
