-- Each location with the nearest facility within 10 km, sought among all in its band of latitude.
WITH near AS (
    SELECT l.feed_id, key_point_standard, layer_id, feature_no, name AS facility_name,
           12742 * asin(sqrt(sin(radians(f.latitude - l.latitude) / 2) ^ 2 + cos(radians(l.latitude))
               * cos(radians(f.latitude)) * sin(radians(f.longitude - l.longitude) / 2) ^ 2)) AS distance_km,
           f.feed_id = l.feed_id AS same_line
    FROM key_point_locations l JOIN curate_facilities f ON f.latitude BETWEEN l.latitude - 0.1 AND l.latitude + 0.1
    WHERE distance_km <= 10
)
SELECT l.feed_id, l.key_point_standard, n.* EXCLUDE (feed_id, key_point_standard)
FROM key_point_locations l
LEFT JOIN near n ON n.feed_id = l.feed_id AND n.key_point_standard IS NOT DISTINCT FROM l.key_point_standard
QUALIFY row_number() OVER (PARTITION BY l.feed_id, l.key_point_standard ORDER BY distance_km, layer_id, feature_no) = 1
