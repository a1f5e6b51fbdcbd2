-- The rail facts of every usable delivery.
SELECT v.feed_id, delivery_id, date, volume_m3_per_day, volume_m3_per_day * 6.2898 AS volume_barrels_per_day,
       coalesce(report_date, timezone('UTC', last_day(max(date) OVER (PARTITION BY delivery_id))::TIMESTAMP))
           AS source_last_updated,
       is_current
FROM rail_row_checks JOIN workbook_verdicts v USING (delivery_id) JOIN rail_update_labels USING (delivery_id)
WHERE rule IS NULL AND NOT fatal
