-- The ten busiest key points of each year and product.
SELECT year, product,
       (row_number() OVER (PARTITION BY year, product ORDER BY volume_m3 DESC, feed_id, key_point_standard))::INT AS rank,
       feed_id, key_point_standard, volume_m3
FROM (SELECT year(date)::INT AS year, product, feed_id, key_point_standard, round(sum(volume), 1) AS volume_m3
      FROM product_flows GROUP BY ALL)
QUALIFY rank <= 10
