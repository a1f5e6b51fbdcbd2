-- The lineage of every usable workbook, without its transform time.
WITH described AS (
    SELECT delivery_id, report_date, report_label, report_sheet, latest_data_month FROM production_report_metadata
    UNION ALL
    SELECT delivery_id, source_last_updated,
           IF(report_date IS NULL,
              'ASSUMED: the workbook gives no usable update date, so the end of its latest month stands in',
              report_label),
           'CrudeOilExportsByRail', max(date)
    FROM delivered_rail JOIN rail_update_labels USING (delivery_id) GROUP BY ALL
)
SELECT delivery_id, source_name, d.raw_filename, run_id, run_type, d.retrieved_at AS date_retrieved_utc,
       report_date, report_label, report_sheet, latest_data_month, assumed
FROM deliveries d JOIN feeds USING (feed_id) JOIN described USING (delivery_id) JOIN workbook_verdicts USING (delivery_id)
WHERE NOT fatal
