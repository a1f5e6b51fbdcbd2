-- Each location against every edge of its feed's valid corridors.
WITH rings AS (
    SELECT feed_id, key_point_standard, layer_id, feature_no, polygon_no, ring_no,
           count(*) FILTER ((e.latitude > l.latitude) <> (next_latitude > l.latitude) AND l.longitude < e.longitude
               + (next_longitude - e.longitude) * (l.latitude - e.latitude) / (next_latitude - e.latitude)) % 2 = 1
               AS inside
    FROM key_point_locations l JOIN corridor_extents USING (feed_id) JOIN feature_positions e USING (layer_id, feature_no)
    GROUP BY ALL
), hits AS (
    SELECT DISTINCT feed_id, key_point_standard, layer_id, feature_no
    FROM rings GROUP BY feed_id, key_point_standard, layer_id, feature_no, polygon_no
    HAVING bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1)
)
SELECT l.feed_id, l.key_point_standard,
       CASE WHEN count(h.layer_id) > 0 THEN 'inside'
            WHEN l.feed_id IN (SELECT feed_id FROM corridor_extents) THEN 'outside' ELSE 'no_corridor' END AS status,
       count(h.layer_id) AS containing_features, min(h.layer_id) AS layer_id,
       first(h.feature_no ORDER BY h.layer_id, h.feature_no) AS feature_no
FROM key_point_locations l
LEFT JOIN hits h ON h.feed_id = l.feed_id AND h.key_point_standard IS NOT DISTINCT FROM l.key_point_standard
GROUP BY 1, 2
