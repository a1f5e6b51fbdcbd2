-- The first problem of every feature. Crossings are sought among all pairs of a ring's edges.
WITH rings AS (
    SELECT layer_id, feature_no, bool_or((abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE) AS bad_position,
           count(*) < 4 OR arg_min([x, y], position_no) <> arg_max([x, y], position_no) AS bad_ring
    FROM feature_positions GROUP BY layer_id, feature_no, polygon_no, ring_no
), crossed AS (
    SELECT DISTINCT layer_id, feature_no, true AS crossing
    FROM feature_positions a JOIN feature_positions b USING (layer_id, feature_no, polygon_no, ring_no)
    WHERE sign((a.next_x - a.x) * (b.y - a.y) - (a.next_y - a.y) * (b.x - a.x))
        * sign((a.next_x - a.x) * (b.next_y - a.y) - (a.next_y - a.y) * (b.next_x - a.x)) < 0
      AND sign((b.next_x - b.x) * (a.y - b.y) - (b.next_y - b.y) * (a.x - b.x))
        * sign((b.next_x - b.x) * (a.next_y - b.y) - (b.next_y - b.y) * (a.next_x - b.x)) < 0
)
SELECT layer_id, feature_no,
       CASE WHEN geometry IS NULL THEN 'null_geometry'
            WHEN (geometry_type IN IF(geometry_role = 'corridor', ['Polygon', 'MultiPolygon'], ['Point'])) IS NOT TRUE
                 THEN 'wrong_type'
            WHEN position_count = 0 THEN 'empty_geometry'
            WHEN source_crs NOT IN ('EPSG:4326', 'EPSG:3857') THEN 'unknown_crs'
            WHEN bad_position IS NOT FALSE THEN 'bad_position'
            WHEN geometry_role = 'corridor' AND bad_ring THEN 'bad_ring'
            WHEN crossing THEN 'self_crossing' END AS problem,
       problem IS NULL AS valid
FROM map_features
LEFT JOIN (SELECT layer_id, feature_no, bool_or(COLUMNS('^bad_')) FROM rings GROUP BY ALL) USING (layer_id, feature_no)
LEFT JOIN crossed USING (layer_id, feature_no)
