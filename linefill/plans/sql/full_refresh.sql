-- Every run, whether it passes the barrier, and what it publishes.
WITH runs AS (
    SELECT run_id, count(*) AS delivery_count, count(*) FILTER (fatal) AS fatal_count,
           count(*) FILTER (kind <> 'throughput') AS workbooks
    FROM delivery_verdicts JOIN feeds USING (feed_id) GROUP BY ALL
), judged AS (
    SELECT run_id, delivery_count, fatal_count, expected_feeds - retrieved_feeds AS missing_count,
           fatal_count = 0 AND complete AS published, workbooks
    FROM runs JOIN stream_run_completeness USING (run_id)
)
SELECT run_id, delivery_count, fatal_count, missing_count, published,
       sum(IF(published AND fact_table = 'flow', rows_loaded, 0))::BIGINT AS flow_rows,
       sum(IF(published AND fact_table = 'capacity', rows_loaded, 0))::BIGINT AS capacity_rows,
       sum(IF(published AND fact_table = 'production', rows_loaded, 0))::BIGINT AS production_rows,
       sum(IF(published AND fact_table = 'rail', rows_loaded, 0))::BIGINT AS rail_rows,
       IF(published, workbooks, 0) AS metadata_rows
FROM judged LEFT JOIN load_facts_by_run USING (run_id)
GROUP BY ALL
