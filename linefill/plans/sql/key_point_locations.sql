-- Each key point's most frequent position and spelling, with flags for doubtful ones.
WITH positions AS (
    SELECT feed_id, key_point_standard AS point, latitude, longitude, count(*) AS seen FROM product_flows GROUP BY ALL
), chosen AS (
    SELECT DISTINCT ON (feed_id, point) * FROM positions ORDER BY seen DESC, latitude, longitude
), spellings AS (
    SELECT DISTINCT ON (feed_id, point) feed_id, key_point_standard AS point, key_point_original
    FROM product_flows GROUP BY 1, 2, 3 ORDER BY count(*) DESC, key_point_original
), measured AS (
    SELECT c.feed_id, c.point AS key_point_standard, key_point_original, c.latitude, c.longitude,
           sum(p.seen)::BIGINT AS observations, count(*) AS position_count,
           max(12742 * asin(sqrt(sin(radians(p.latitude - c.latitude) / 2) ^ 2 + cos(radians(c.latitude))
               * cos(radians(p.latitude)) * sin(radians(p.longitude - c.longitude) / 2) ^ 2))) AS max_shift_km
    FROM chosen c
    JOIN positions p ON p.feed_id = c.feed_id AND p.point IS NOT DISTINCT FROM c.point
    JOIN spellings s ON s.feed_id = c.feed_id AND s.point IS NOT DISTINCT FROM c.point
    GROUP BY ALL
)
SELECT *, max_shift_km > 1 OR latitude = 0 AND longitude = 0 AS implausible,
       count(*) OVER (PARTITION BY feed_id, latitude, longitude) > 1 AS duplicate
FROM measured
