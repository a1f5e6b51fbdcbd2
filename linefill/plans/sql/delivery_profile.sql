-- Date range, counts and total throughput of each usable delivery.
SELECT u.delivery_id, u.feed_id,
       count(*) FILTER (NOT is_helper) AS product_rows, count(*) FILTER (is_helper) AS helper_rows,
       min(date) FILTER (NOT is_helper) AS first_month, max(date) FILTER (NOT is_helper) AS latest_month,
       count(DISTINCT date) FILTER (NOT is_helper) AS month_count,
       count(DISTINCT tidy_key_point) FILTER (NOT is_helper) AS key_point_count,
       coalesce(sum(throughput_number) FILTER (NOT is_helper), 0) AS throughput_sum
FROM usable_throughput_deliveries u LEFT JOIN accepted_throughput a USING (delivery_id)
GROUP BY ALL
