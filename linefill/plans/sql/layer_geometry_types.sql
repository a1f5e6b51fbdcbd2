-- Whether each layer is readable, and which geometry types it holds.
SELECT layer_id, features IS NOT NULL AS readable, count(feature_no) AS feature_count,
       count(DISTINCT f.geometry_type) AS type_count, arg_min(f.geometry_type, feature_no) AS geometry_type,
       count(DISTINCT f.geometry_type) > 1 AS mixed
FROM opened_layers LEFT JOIN map_features f USING (layer_id)
GROUP BY 1, 2
