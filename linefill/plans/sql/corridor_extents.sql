-- The standardized corridor table without its geometry text, whose formatting is free.
SELECT layer_id, feature_no, feed_id, source_crs, 'EPSG:4326' AS crs, max(polygon_no)::INT AS polygon_count,
       (count(*) FILTER (ring_no > 1 AND position_no = 1))::INT AS hole_count, count(*) AS position_count,
       min(longitude) AS min_longitude, min(latitude) AS min_latitude,
       max(longitude) AS max_longitude, max(latitude) AS max_latitude
FROM map_features JOIN validate_geometry USING (layer_id, feature_no) JOIN feature_positions USING (layer_id, feature_no)
WHERE valid AND geometry_role = 'corridor'
GROUP BY ALL
