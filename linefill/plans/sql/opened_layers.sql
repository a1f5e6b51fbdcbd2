-- Every map layer with its coordinate system and, if it is readable, its list of features.
WITH parsed AS MATERIALIZED (SELECT * EXCLUDE (geojson), TRY_CAST(geojson AS JSON) AS document FROM geo_layers)
SELECT * EXCLUDE (document), coalesce(document ->> '$.crs.properties.name', 'EPSG:4326') AS source_crs,
       CASE WHEN (document ->> '$.type') = 'FeatureCollection' AND json_type(document, '$.features') = 'ARRAY'
            THEN json_extract(document, '$.features[*]') END AS features
FROM parsed
