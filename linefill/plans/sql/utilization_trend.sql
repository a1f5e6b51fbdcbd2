-- Each capacity figure beside the rows of the twelve months before it.
WITH paired AS (
    SELECT feed_id, capacity_basis_original, c.date, c.reported_available_capacity_utilization AS utilization,
           round(c.available_capacity_m3_d - c.total_throughput_m3_d, 3) + 0 AS spare_m3_d,
           date_diff('month', e.date, c.date) AS age, age < 12 AND e.available_capacity_m3_d > 0 AS used,
           e.reported_available_capacity_utilization AS earlier,
           e.total_throughput_m3_d * day(last_day(e.date)) AS carried,
           e.available_capacity_m3_d * day(last_day(e.date)) AS offered
    FROM unstamped_capacity_monthly c JOIN unstamped_capacity_monthly e USING (feed_id, capacity_basis_original)
    WHERE e.date BETWEEN c.date - INTERVAL 12 MONTH AND c.date
)
SELECT feed_id, capacity_basis_original, date, utilization, spare_m3_d,
       max(earlier) FILTER (age = 12) AS utilization_year_ago, (count(*) FILTER (used))::INT AS months_used,
       sum(carried) FILTER (used) / sum(offered) FILTER (used) AS utilization_12m
FROM paired
GROUP BY ALL
