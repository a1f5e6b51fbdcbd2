-- Product flows that differ between consecutive usable deliveries.
WITH compared AS (
    SELECT feed_id, place, date, key_point, product, direction_of_flow, trade_type,
           earlier.m3_d AS old_m3_d, later.m3_d AS new_m3_d
    FROM flow_snapshots later
    FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM flow_snapshots) earlier
        USING (feed_id, place, date, key_point, product, direction_of_flow, trade_type)
)
SELECT c.feed_id, d.delivery_id, p.delivery_id AS previous_delivery_id,
       date, key_point, product, direction_of_flow, trade_type,
       CASE WHEN old_m3_d IS NULL THEN 'insert' WHEN new_m3_d IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_m3_d, new_m3_d
FROM compared c
JOIN usable_throughput_deliveries d ON d.feed_id = c.feed_id AND d.place = c.place
JOIN usable_throughput_deliveries p ON p.feed_id = c.feed_id AND p.place = c.place - 1
WHERE old_m3_d IS DISTINCT FROM new_m3_d
