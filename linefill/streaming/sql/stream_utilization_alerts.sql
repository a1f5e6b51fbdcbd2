-- Each figure that some delivery shows nearly full, with the first that did.
SELECT feed_id, date, capacity_basis, arg_min(delivery_id, place) AS first_delivery_id, min(retrieved_at) AS raised_at,
       arg_min(reported_available_capacity_utilization, place) AS utilization, bool_or(is_current) AS still_full
FROM stage_capacity JOIN usable_throughput_deliveries USING (feed_id, delivery_id)
WHERE round(reported_available_capacity_utilization, 6) >= 0.95
GROUP BY ALL
