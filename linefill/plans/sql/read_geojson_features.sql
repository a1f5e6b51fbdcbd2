-- One row per feature of every readable layer.
SELECT layer_id, feature_no, feed_id, source_object_id, name, source_crs, geometry_type, position_count
FROM map_features
