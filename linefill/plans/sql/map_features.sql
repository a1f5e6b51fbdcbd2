-- Every feature of the readable layers with its properties and geometry.
SELECT * EXCLUDE (feature), TRY_CAST(feature ->> '$.properties.OBJECTID_1' AS BIGINT) AS source_object_id,
       feature ->> '$.properties.NAME' AS name, feature ->> '$.properties.TYPE' AS facility_type,
       feature ->> '$.properties.STATUS' AS project_status, feature ->> '$.geometry' AS geometry,
       feature ->> '$.geometry.type' AS geometry_type, feature ->> '$.geometry.coordinates' AS coordinates,
       coalesce(len(regexp_extract_all(coordinates, '\[-?\d[-+.,\deE]*\]')), 0) AS position_count
FROM (SELECT * EXCLUDE (features), generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature
      FROM opened_layers)
