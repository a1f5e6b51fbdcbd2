-- The monthly flow at each location, with the capacity reported for that very point.
WITH by_product AS (
    SELECT feed_id, key_point_standard, date, product, sum(throughput_m3_d) AS m3_d FROM product_flows GROUP BY ALL
), monthly AS (
    SELECT feed_id, key_point_standard, date, sum(m3_d) AS throughput_m3_d,
           first(product ORDER BY round(m3_d, 3) DESC, product) AS main_product
    FROM by_product GROUP BY ALL
)
SELECT m.feed_id, m.key_point_standard, m.date, latitude, longitude, throughput_m3_d, main_product,
       (SELECT arg_min_null(available_capacity_m3_d, capacity_basis_original) FROM unstamped_capacity_monthly c
        WHERE c.feed_id = m.feed_id AND c.date = m.date AND capacity_scope = 'key_point'
          AND trim(regexp_replace(lower(capacity_basis_standard), '[^a-z0-9]+', '_', 'g'), '_') = m.key_point_standard
       ) AS point_capacity_m3_d,
       (SELECT reported_available_capacity_utilization FROM unstamped_capacity_monthly c
        WHERE c.feed_id = m.feed_id AND c.date = m.date AND capacity_scope = 'system') AS line_utilization
FROM monthly m
JOIN key_point_locations l ON l.feed_id = m.feed_id AND l.key_point_standard IS NOT DISTINCT FROM m.key_point_standard
