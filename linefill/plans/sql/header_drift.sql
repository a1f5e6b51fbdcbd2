-- Headers added or removed since the feed's previous readable delivery.
WITH steps AS (
    SELECT feed_id, delivery_id, lag(delivery_id) OVER ledger AS previous_delivery_id,
           headers, lag(headers) OVER ledger AS previous_headers
    FROM deliveries WHERE headers IS NOT NULL
    WINDOW ledger AS (PARTITION BY feed_id ORDER BY retrieved_at, delivery_id)
)
SELECT feed_id, delivery_id, previous_delivery_id, header, IF(header IN headers, 'added', 'removed') AS change
FROM steps, unnest(list_distinct(headers || previous_headers)) either(header)
WHERE list_contains(headers, header) <> list_contains(previous_headers, header)
