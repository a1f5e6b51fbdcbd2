-- The non-blank measures of the production rows in the ledger, one per line, with the row's month.
WITH cells AS (
    UNPIVOT production_rows ON COLUMNS(* EXCLUDE (delivery_id, row_no, month_label)) INTO NAME field VALUE cell
), tidied AS (
    SELECT *, trim(regexp_replace(COLUMNS('^(month_label|cell)$'), '[\s\v\x85\pZ]+', ' ', 'g')) AS "tidy_\1" FROM cells
), parsed AS (
    SELECT *, TRY_CAST(regexp_extract(COLUMNS('^tidy_(.*)'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
                  AS "\1_number"
    FROM tidied WHERE tidy_cell <> ''
)
SELECT delivery_id, feed_id, retrieved_at, row_no AS row_number, field,
       IF(isfinite(cell_number), cell_number, NULL) AS value,
       list_position(['nl_light', 'nl_heavy', 'ont', 'nb', 'mb', 'nwt', 'sk_light', 'sk_heavy', 'ab_conv_light',
                      'ab_conv_heavy', 'ab_upgraded', 'ab_non_upgraded', 'bc_light', 'bc_cond', 'ab_cond', 'ns_cond',
                      'sk_cond'], field) AS component_no,
       CASE WHEN regexp_full_match(month_label, '[A-Za-z]{3}-\d\d') THEN try_strptime(month_label, '%b-%y')
            WHEN month_label_number BETWEEN 1 AND 99999
                 THEN date_trunc('month', DATE '1899-12-30' + floor(month_label_number)::INT)
       END::DATE AS month
FROM parsed JOIN deliveries USING (delivery_id)
