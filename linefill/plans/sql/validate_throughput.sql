-- Counts and verdict of every throughput delivery.
WITH errors AS (
    SELECT delivery_id, count(*) AS issues, count(DISTINCT row_number) AS rejected FROM throughput_row_errors GROUP BY ALL
), compared AS (
    SELECT s.*, coalesce(issues, 0) AS row_issues, coalesce(rejected, 0) AS rejected_rows,
           coalesce(lag(s.total_rows) OVER (PARTITION BY feed_id ORDER BY retrieved_at, delivery_id),
                    p.total_rows) AS previous_rows
    FROM throughput_structure s LEFT JOIN errors USING (delivery_id) JOIN prior_row_counts p USING (feed_id)
)
SELECT delivery_id, feed_id, total_rows, IF(fatal, 0, total_rows - rejected_rows) AS passed_rows, rejected_rows,
       IF(NOT fatal AND total_rows < previous_rows, 1, 0)::BIGINT AS warned_rows,
       len(structure_errors) + row_issues + warned_rows AS issue_count, fatal, is_current
FROM compared
