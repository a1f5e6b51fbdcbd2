-- Counts, warnings and verdict of every production and rail delivery.
WITH judged_rows AS (
    SELECT delivery_id, row_number, count(*) FILTER (severity = 'error') > 0 AS rejected,
           count(*) FILTER (severity = 'warning') AS warnings, NULL::DATE AS date
    FROM production_months LEFT JOIN production_row_issues USING (delivery_id, row_number) GROUP BY ALL
    UNION ALL SELECT delivery_id, row_number, rule IS NOT NULL, 0, date FROM rail_row_checks
), counted AS (
    SELECT s.*, count(*) FILTER (NOT rejected) AS passed_rows, count(*) FILTER (rejected) AS rejected_rows,
           coalesce(sum(warnings), 0)::BIGINT AS row_warnings, max(date) AS greatest_date
    FROM workbook_structure s LEFT JOIN judged_rows r ON r.delivery_id = s.delivery_id AND structure_error IS NULL
    GROUP BY ALL
), judged AS (
    SELECT c.*, IF(structure_error IS NULL, passed_rows + rejected_rows, sheet_rows) AS total_rows,
           coalesce(structure_error, IF(
               m.problem IS NOT NULL
                   OR kind = 'rail' AND (passed_rows = 0 OR timezone('UTC', u.report_date) < greatest_date),
               'report_date', NULL)) AS fatal_rule,
           kind = 'rail' AND passed_rows > 0 AND u.report_date IS NULL AS assumed
    FROM counted c
    LEFT JOIN production_report_metadata m USING (delivery_id) LEFT JOIN rail_update_labels u USING (delivery_id)
), compared AS (
    SELECT j.*, fatal_rule IS NOT NULL AS fatal,
           structure_error IS NULL AND j.total_rows < coalesce(
               lag(j.total_rows) OVER (PARTITION BY feed_id ORDER BY retrieved_at, delivery_id), p.total_rows, 0
           ) AS decreased
    FROM judged j JOIN prior_row_counts p USING (feed_id)
)
SELECT *, row_warnings + assumed::INT + decreased::INT AS warned_rows,
       NOT fatal AND row_number() OVER (PARTITION BY feed_id, fatal ORDER BY retrieved_at DESC, delivery_id DESC) = 1
           AS is_current
FROM compared
