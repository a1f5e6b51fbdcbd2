-- The throughput deliveries that aren't fatal, numbered in ledger order within their feed.
SELECT feed_id, delivery_id, retrieved_at, is_current,
       row_number() OVER (PARTITION BY feed_id ORDER BY retrieved_at, delivery_id) AS place
FROM throughput_structure
WHERE NOT fatal
