-- Retrievals per week and kind of source.
SELECT date_trunc('week', timezone('UTC', retrieved_at))::DATE AS week_start, kind, count(*) AS retrievals,
       count(DISTINCT feed_id) AS feed_count, count(*) FILTER (run_type = 'forced') AS forced,
       count(*) FILTER (run_id IS NULL) AS without_lineage, count(*) FILTER (headers IS NULL) AS unreadable
FROM deliveries JOIN feeds USING (feed_id)
GROUP BY ALL
