-- Every version of each capacity figure, found by following each key through all its feed's usable deliveries.
WITH walked AS (
    SELECT feed_id, date, capacity_basis, delivery_id, place, retrieved_at,
           total_throughput_m3_d AS total, available_capacity_m3_d AS available,
           lag(total_throughput_m3_d) OVER ledger AS old_total, lag(available_capacity_m3_d) OVER ledger AS old_available
    FROM (SELECT DISTINCT feed_id, date, capacity_basis FROM stage_capacity)
    JOIN usable_throughput_deliveries USING (feed_id)
    LEFT JOIN stage_capacity USING (feed_id, delivery_id, date, capacity_basis)
    WINDOW ledger AS (PARTITION BY feed_id, date, capacity_basis ORDER BY place)
)
SELECT feed_id, date, capacity_basis, (count(total) OVER ledger)::INT AS version, delivery_id,
       total AS total_throughput_m3_d, available AS available_capacity_m3_d,
       retrieved_at AS valid_from, lead(retrieved_at) OVER ledger AS valid_to
FROM walked
WHERE (total IS NULL) <> (old_total IS NULL) OR (available IS NULL) <> (old_available IS NULL)
   OR abs(total - old_total) > 0.001 OR abs(available - old_available) > 0.001
WINDOW ledger AS (PARTITION BY feed_id, date, capacity_basis ORDER BY place)
QUALIFY total IS NOT NULL
