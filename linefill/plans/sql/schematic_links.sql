-- Each feed's minimum spanning tree without the geometry text, grown from its first location by the lowest link out.
WITH RECURSIVE places AS (
    SELECT feed_id, coalesce(key_point_standard, '') AS name, radians(latitude) AS north, radians(longitude) AS east
    FROM key_point_locations WHERE latitude <> 0 OR longitude <> 0
), links AS (
    SELECT a.feed_id, a.name AS from_key_point, b.name AS to_key_point,
           12742 * asin(sqrt(sin((b.north - a.north) / 2) ^ 2
                             + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2)) AS length_km
    FROM places a JOIN places b ON a.feed_id = b.feed_id AND a.name < b.name
), grown(feed_id, from_key_point, to_key_point, length_km, reached) AS (
    SELECT feed_id, NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE, [min(name)] FROM places GROUP BY feed_id
    UNION ALL
    SELECT l.*, list_distinct(reached || [l.from_key_point, l.to_key_point])
    FROM grown g JOIN links l ON l.feed_id = g.feed_id
    WHERE list_contains(reached, l.from_key_point) <> list_contains(reached, l.to_key_point)
    QUALIFY row_number() OVER (
        PARTITION BY l.feed_id ORDER BY round(l.length_km * 1000), l.from_key_point, l.to_key_point) = 1
)
SELECT feed_id, nullif(from_key_point, '') AS from_key_point, to_key_point, pipeline_id, length_km,
       feed_id IN (SELECT feed_id FROM corridor_extents) AS has_corridor,
       'schematic' AS geometry_method, 'approximate' AS accuracy_class
FROM grown JOIN line_terms USING (feed_id)
WHERE length_km IS NOT NULL
