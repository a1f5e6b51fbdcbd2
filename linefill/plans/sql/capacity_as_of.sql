-- The capacity figures known at the start of four quarters.
WITH chosen AS (
    SELECT as_of, feed_id, arg_max(delivery_id, place) AS delivery_id
    FROM unnest(['2025-10-01', '2026-01-01', '2026-04-01', '2026-07-01']::DATE[]) cutoffs(as_of)
    JOIN usable_throughput_deliveries ON timezone('UTC', retrieved_at) < as_of
    GROUP BY as_of, feed_id
)
SELECT as_of, feed_id, delivery_id, date, capacity_basis,
       total_throughput_m3_d, available_capacity_m3_d, reported_available_capacity_utilization
FROM chosen JOIN stage_capacity USING (feed_id, delivery_id)
