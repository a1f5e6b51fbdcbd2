-- Volumes per key point by year and product, by year and for all time.
SELECT feed_id, key_point_standard, level, levels.year, levels.product, sum(volume) AS volume_m3,
       sum(volume) * 6.2898 AS volume_barrels, count(DISTINCT date) AS months_reported
FROM product_flows f,
     LATERAL (VALUES ('product', year(date)::INT, f.product), ('year', year(date)::INT, 'all'), ('point', 0, 'all'))
         levels(level, year, product)
GROUP BY ALL
