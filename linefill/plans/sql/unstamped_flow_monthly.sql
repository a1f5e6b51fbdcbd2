-- The published flow table, without its transform time.
SELECT f.feed_id, delivery_id, row_number, date, pipeline_id,
       trim(regexp_replace(lower(IF(lower(key_point) = alias_label, alias_name, key_point)), '[^a-z0-9]+', '_', 'g'),
            '_') AS key_point_standard,
       IF(trade_type = 'intracanada / export', 'mixed_intracanada_export',
          trim(regexp_replace(lower(trade_type), '[^a-z0-9]+', '_', 'g'), '_')) AS trade_type_standard,
       f.pipeline_name, key_point AS key_point_original, trade_type AS trade_type_original,
       regexp_replace(product, '[ /]+', '_', 'g') AS product,
       direction_of_flow, latitude, longitude, throughput_m3_d, throughput_barrels_d
FROM stage_flow f JOIN line_terms USING (feed_id) JOIN usable_throughput_deliveries USING (delivery_id)
WHERE is_current
