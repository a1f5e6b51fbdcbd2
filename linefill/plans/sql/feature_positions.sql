-- Every position of every point, polygon and multipolygon, in source units and in degrees, with the next one.
WITH shapes AS (
    SELECT layer_id, feature_no, source_crs,
           TRY_CAST(CASE geometry_type WHEN 'Point' THEN '[[[' || coordinates || ']]]'
                                       WHEN 'Polygon' THEN '[' || coordinates || ']'
                                       WHEN 'MultiPolygon' THEN coordinates END::JSON AS DOUBLE[][][][]) AS polygons
    FROM map_features
), placed AS (
    SELECT layer_id, feature_no, polygon_no, ring_no, position_no, xy[1] AS x, xy[2] AS y,
           IF(source_crs = 'EPSG:3857', degrees(x / 6378137), x) AS longitude,
           IF(source_crs = 'EPSG:3857', degrees(2 * atan(exp(y / 6378137)) - pi() / 2), y) AS latitude
    FROM shapes, unnest(polygons) WITH ORDINALITY p(rings, polygon_no), unnest(rings) WITH ORDINALITY r(ring, ring_no),
         unnest(ring) WITH ORDINALITY v(xy, position_no)
)
SELECT *, lead(COLUMNS('^(x|y|longitude|latitude)$'))
              OVER (PARTITION BY layer_id, feature_no, polygon_no, ring_no ORDER BY position_no) AS "next_\1"
FROM placed
