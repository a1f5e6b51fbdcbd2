-- The curated corridor table without its geometry text, whose formatting is free.
SELECT layer_id, feature_no, pipeline_id, pipeline_name, provider AS source_name, source_object_id, source_crs,
       geometry_role, 'source_vector' AS geometry_method, 'authoritative' AS accuracy_class
FROM map_features JOIN line_terms USING (feed_id)
WHERE geometry_role = 'corridor'
