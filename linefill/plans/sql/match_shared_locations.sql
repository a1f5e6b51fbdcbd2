-- Each location with its hub, by the transitive closure of being at most 0.5 km apart.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY feed_id, key_point_standard) AS id FROM key_point_locations
), neighbours AS (
    SELECT a.id, b.id AS other
    FROM numbered a JOIN numbered b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE 12742 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
              * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) <= 0.5
), reached AS (
    SELECT * FROM neighbours UNION SELECT r.id, n.other FROM reached r JOIN neighbours n ON n.id = r.other
)
SELECT l.feed_id, l.key_point_standard, min(m.feed_id) AS hub_feed_id,
       arg_min_null(m.key_point_standard, m.id) AS hub_key_point,
       count(*) AS hub_locations, count(DISTINCT m.feed_id) AS hub_feeds
FROM reached r JOIN numbered l ON l.id = r.id JOIN numbered m ON m.id = r.other
GROUP BY 1, 2
