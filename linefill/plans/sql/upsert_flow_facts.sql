-- The flow table after merging all deliveries in order.
SELECT feed_id, date, key_point, product, direction_of_flow, trade_type, arg_max(m3_d, place) AS throughput_m3_d,
       arg_min(delivery_id, place) AS first_delivery_id, arg_max(delivery_id, place) AS last_delivery_id,
       count(*) FILTER (m3_d <> earlier) AS revisions
FROM (
    SELECT *, lag(m3_d) OVER (PARTITION BY feed_id, date, key_point, product, direction_of_flow, trade_type
                              ORDER BY place) AS earlier
    FROM flow_snapshots
)
GROUP BY ALL
