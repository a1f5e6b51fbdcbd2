-- What each usable delivery adds to each fact table.
SELECT delivery_id, fact_table, feed_id, run_id, count(*) AS rows_loaded,
       min(date) AS first_month, max(date) AS latest_month, sum(m3_d) AS sum_m3_d
FROM (
    SELECT delivery_id, 'flow' AS fact_table, date, throughput_m3_d AS m3_d FROM stage_flow
    UNION ALL SELECT delivery_id, 'capacity', date, total_throughput_m3_d FROM stage_capacity
    UNION ALL SELECT delivery_id, 'production', month, m3_per_day FROM delivered_production
    UNION ALL SELECT delivery_id, 'rail', date, volume_m3_per_day FROM delivered_rail
) JOIN deliveries USING (delivery_id)
GROUP BY ALL
