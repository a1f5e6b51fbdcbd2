-- The published flows that may be added up, each with its month's volume.
SELECT *, throughput_m3_d * day(last_day(date)) AS volume FROM unstamped_flow_monthly WHERE product <> 'total'
