-- The valid facilities in degrees, with tidy attributes.
SELECT layer_id, feature_no, feed_id, pipeline_id, provider AS source_name, source_object_id,
       nullif(trim(regexp_replace(COLUMNS('^(name|facility_type|project_status)$'), '[\s\v\x85\pZ]+', ' ', 'g')), '')
           AS "\1",
       longitude, latitude
FROM map_features JOIN line_terms USING (feed_id)
JOIN validate_geometry USING (layer_id, feature_no) JOIN feature_positions USING (layer_id, feature_no)
WHERE valid AND geometry_role = 'facility'
