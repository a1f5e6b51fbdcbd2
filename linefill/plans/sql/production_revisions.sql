-- How each production estimate moved over the deliveries that reported it.
SELECT feed_id, month, oil_type, len(reported) AS report_count,
       reported[1] AS first_m3_per_day, reported[-1] AS latest_m3_per_day,
       len([i FOR i IN range(1, len(reported)) IF reported[i] <> reported[i + 1]]) AS revisions,
       reported[-1] / nullif(reported[1], 0) AS latest_to_first
FROM (
    SELECT feed_id, month, oil_type, list(m3_per_day ORDER BY retrieved_at, delivery_id) AS reported
    FROM delivered_production JOIN deliveries USING (feed_id, delivery_id) GROUP BY ALL
)
