-- The capacity figures of each feed's current delivery.
SELECT feed_id, delivery_id, date, capacity_basis, capacity_scope,
       total_throughput_m3_d, available_capacity_m3_d, reported_available_capacity_utilization
FROM stage_capacity JOIN usable_throughput_deliveries USING (feed_id, delivery_id)
WHERE is_current
