-- Each production workbook's annual sheet, report date and latest data month.
WITH sheets AS (
    SELECT delivery_id, arg_min(sheet, years_back) AS report_sheet
    FROM deliveries JOIN sheet_cells USING (delivery_id) JOIN (VALUES (0), (1)) choices(years_back)
      ON sheet = printf('%02dTABLE - cubic meters per day', (year(timezone('UTC', retrieved_at)) - years_back) % 100)
    GROUP BY ALL
), labelled AS (
    SELECT delivery_id, sheet AS report_sheet, cell_text AS report_label, report_date
    FROM cell_dates WHERE row_no = 2 AND col_no = 1 AND tidy_text <> ''
), months AS (
    SELECT delivery_id, max(month) AS latest_data_month
    FROM production_cells WHERE component_no > 0 OR field = 'canada_total' GROUP BY ALL
)
SELECT delivery_id, feed_id, report_sheet, report_label, report_date, latest_data_month,
       CASE WHEN report_sheet IS NULL THEN 'no_sheet' WHEN report_label IS NULL THEN 'no_label'
            WHEN report_date IS NULL THEN 'bad_date' WHEN latest_data_month IS NULL THEN 'no_months'
            WHEN timezone('UTC', report_date) < latest_data_month THEN 'stale' END AS problem
FROM deliveries JOIN feeds USING (feed_id)
LEFT JOIN sheets USING (delivery_id)
LEFT JOIN labelled USING (delivery_id, report_sheet)
LEFT JOIN months USING (delivery_id)
WHERE kind = 'production'
