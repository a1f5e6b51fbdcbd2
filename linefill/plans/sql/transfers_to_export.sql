-- Each feed's network and its nearest exporting feed, by walks no longer than the network has feeds.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.feed_id, b.feed_id AS other
    FROM match_shared_locations a JOIN match_shared_locations b
      ON a.hub_feed_id = b.hub_feed_id AND a.hub_key_point IS NOT DISTINCT FROM b.hub_key_point
), reached AS (
    SELECT * FROM links UNION SELECT r.feed_id, l.other FROM reached r JOIN links l ON l.feed_id = r.other
), networks AS (
    SELECT feed_id, min(other) AS network_id, count(*) AS network_feeds FROM reached GROUP BY ALL
), walks AS (
    SELECT DISTINCT feed_id, 0 AS steps, feed_id AS exporter
    FROM product_flows WHERE throughput_m3_d > 0 AND trade_type_standard IN ('export', 'mixed_intracanada_export')
    UNION ALL
    SELECT other, steps + 1, min(exporter)
    FROM walks JOIN links USING (feed_id) JOIN networks USING (feed_id) WHERE steps < network_feeds GROUP BY 1, 2
)
SELECT feed_id, network_id, network_feeds, min(steps) AS transfers, arg_min(exporter, steps) AS export_feed_id
FROM networks LEFT JOIN walks USING (feed_id)
GROUP BY ALL
