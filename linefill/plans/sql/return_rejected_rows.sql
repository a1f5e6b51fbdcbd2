-- The rejected throughput rows of each feed's current delivery.
SELECT q.* FROM quarantine_throughput q JOIN usable_throughput_deliveries u USING (delivery_id) WHERE u.is_current
