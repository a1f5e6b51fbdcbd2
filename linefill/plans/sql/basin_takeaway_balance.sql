-- Production, line figures and rail exports per basin and month.
WITH produced AS (
    SELECT basin_id, month, sum(m3_per_day) AS production_m3_d,
           sum(m3_per_day) FILTER (constraint_category = 'constrained') AS constrained_m3_d
    FROM unstamped_production_monthly JOIN feeds USING (feed_id) GROUP BY ALL
), carried AS (
    SELECT basin_id, date AS month, sum(total_throughput_m3_d) FILTER (available_capacity_m3_d > 0) AS throughput_m3_d,
           sum(available_capacity_m3_d) FILTER (available_capacity_m3_d > 0) AS capacity_m3_d,
           count(DISTINCT feed_id) FILTER (available_capacity_m3_d > 0) AS lines
    FROM unstamped_capacity_monthly JOIN feeds USING (feed_id) GROUP BY ALL
), railed AS (
    SELECT basin_id, date AS month, sum(volume_m3_per_day) AS rail_m3_d
    FROM unstamped_rail_exports_monthly JOIN feeds USING (feed_id) GROUP BY ALL
)
SELECT basin_id, month, production_m3_d, constrained_m3_d, throughput_m3_d, capacity_m3_d,
       coalesce(lines, 0) AS lines_reporting, throughput_m3_d / capacity_m3_d AS utilization,
       rail_m3_d, rail_m3_d / nullif(rail_m3_d + throughput_m3_d, 0) AS rail_share
FROM produced FULL JOIN carried USING (basin_id, month) FULL JOIN railed USING (basin_id, month)
