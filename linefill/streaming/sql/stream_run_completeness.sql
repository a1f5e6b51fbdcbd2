-- Whether each run retrieved every feed of the basins it touched.
WITH runs AS (
    SELECT run_id, list(feed_id) AS retrieved, list(basin_id) AS basins,
           min(retrieved_at) AS started_at, max(retrieved_at) AS ended_at
    FROM deliveries JOIN feeds USING (feed_id) WHERE run_id IS NOT NULL GROUP BY ALL
)
SELECT run_id, count(*) AS expected_feeds, count(*) FILTER (feed_id IN retrieved) AS retrieved_feeds,
       bool_and(feed_id IN retrieved) AS complete,
       string_agg(source_name, ',' ORDER BY source_name) FILTER (feed_id NOT IN retrieved) AS missing_sources,
       started_at, ended_at
FROM runs JOIN feeds ON basin_id IN basins
GROUP BY ALL
