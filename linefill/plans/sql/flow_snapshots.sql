-- The product flows of each usable delivery, one per natural key.
SELECT feed_id, date, key_point, product, direction_of_flow, trade_type, delivery_id, place,
       arg_min(throughput_m3_d, row_number) AS m3_d
FROM stage_flow JOIN usable_throughput_deliveries USING (feed_id, delivery_id)
WHERE product <> 'total'
GROUP BY ALL
