-- The exports after a refresh from the ledger: the months of each feed's latest delivery in a published run.
SELECT * FROM delivered_months WHERE delivery_id IN (
    SELECT DISTINCT ON (feed_id) delivery_id
    FROM deliveries JOIN full_refresh USING (run_id)
    WHERE published
    ORDER BY retrieved_at DESC, delivery_id DESC)
