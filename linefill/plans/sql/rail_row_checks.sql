-- Each rail row with a volume: its date, its number and its first error.
WITH tidied AS (
    SELECT delivery_id, row_no,
           nullif(trim(regexp_replace(COLUMNS('^(year_text|month_name|volume_m3_per_day)$'),
                                      '[\s\v\x85\pZ]+', ' ', 'g')), '') AS "\1"
    FROM rail_rows SEMI JOIN deliveries USING (delivery_id)
), filled AS (
    SELECT * REPLACE (last_value(year_text IGNORE NULLS) OVER (PARTITION BY delivery_id ORDER BY row_no) AS year_text)
    FROM tidied
), parsed AS (
    SELECT delivery_id, row_no,
           TRY_CAST(regexp_extract(COLUMNS('^(year|volume)_'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
               AS "\1",
           list_position([lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)], lower(month_name)) AS month
    FROM filled WHERE volume_m3_per_day IS NOT NULL
), dated AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND year = floor(year) THEN make_date(year::INT, month, 1) END AS date
    FROM parsed
)
SELECT delivery_id, row_no AS row_number, date, IF(isfinite(volume), volume, NULL) AS volume_m3_per_day,
       CASE WHEN month IS NULL THEN 'month'
            WHEN date IS NULL OR row_no > min(row_no) OVER (PARTITION BY delivery_id, date) THEN 'year_month'
            WHEN volume_m3_per_day IS NULL OR volume < 0 THEN 'volume_m3_per_day' END AS rule
FROM dated
