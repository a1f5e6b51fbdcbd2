-- Every throughput row in the ledger beside its contract, with tidy labels, numbers, date and unique key.
WITH tidied AS (
    SELECT *,
           trim(regexp_replace(coalesce(COLUMNS(* EXCLUDE (delivery_id, row_no, feed_id)), ''),
                               '[\s\v\x85\pZ]+', ' ', 'g')) AS "tidy_\0"
    FROM throughput_rows
), parsed AS (
    SELECT *,
           nullif(nullif(TRY_CAST(regexp_extract(
               COLUMNS('^tidy_(latitude|longitude|throughput|.*_volume|.*_capacity)$'),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\1_number",
           TRY_CAST(regexp_extract(COLUMNS('^tidy_(month|year)_text$'), '^[+-]?\d+$') AS DOUBLE) AS "\1_number",
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{1,2}-\d{1,2}') AND date_text NOT LIKE '0000%'
                THEN TRY_CAST(date_text AS DATE) END AS date
    FROM tidied
)
SELECT r.*, d.retrieved_at, c.report_style, c.key_points, c.benchmark_point,
       c.company AS contract_company, c.pipeline_name AS contract_pipeline,
       IF(c.report_style = 'system_row', tidy_key_point = 'system', tidy_product IN ('', 'total')) AS is_helper,
       [tidy_date_text, tidy_pipeline_name, tidy_key_point, tidy_product,
        IF(c.report_style = 'benchmark_point', tidy_trade_type, '')] AS unique_key
FROM parsed r
JOIN deliveries d ON d.delivery_id = r.delivery_id
JOIN feed_contracts c ON c.feed_id = r.feed_id
