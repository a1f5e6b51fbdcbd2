-- The flow observations of every usable delivery.
SELECT delivery_id, row_no AS row_number, feed_id, date,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(tidy_pipeline_name, ' ')], ' ')
           AS pipeline_name,
       nullif(tidy_key_point, '') AS key_point, latitude_number AS latitude, longitude_number AS longitude,
       nullif(tidy_direction_of_flow, '') AS direction_of_flow, nullif(tidy_trade_type, '') AS trade_type,
       nullif(tidy_product, '') AS product,
       throughput_number * 1000 AS throughput_m3_d, throughput_number * 6.2898 * 1000 AS throughput_barrels_d
FROM accepted_throughput
WHERE CASE report_style WHEN 'benchmark_point' THEN tidy_key_point <> 'system' AND throughput_number IS NOT NULL
                        WHEN 'total_row' THEN tidy_product NOT IN ('', 'total')
                        ELSE tidy_key_point <> 'system' END
