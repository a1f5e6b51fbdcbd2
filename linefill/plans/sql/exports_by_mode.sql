-- Yearly export volumes per basin, by line and by rail.
SELECT basin_id, year(date)::INT AS year, sum(volume) FILTER (mode = 'export') AS line_export_m3,
       sum(volume) FILTER (mode = 'mixed_intracanada_export') AS line_mixed_m3,
       sum(volume) FILTER (mode = 'rail') AS rail_m3, rail_m3 / nullif(rail_m3 + line_export_m3, 0) AS rail_share
FROM (
    SELECT feed_id, date, trade_type_standard AS mode, volume
    FROM product_flows WHERE trade_type_standard IN ('export', 'mixed_intracanada_export')
    UNION ALL SELECT feed_id, date, 'rail', volume_m3_per_day * day(last_day(date)) FROM unstamped_rail_exports_monthly
) JOIN feeds USING (feed_id)
GROUP BY 1, 2
