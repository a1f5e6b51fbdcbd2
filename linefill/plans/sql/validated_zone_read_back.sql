-- The accepted rows of current deliveries as they read back from CSV in their feed's layout.
SELECT feed_id, row_no AS row_number, IF('Date' IN required_headers, date, NULL) AS date,
       IF('Key Point' IN required_headers, nullif(replace(key_point, e'\r\n', e'\n'), ''), NULL) AS key_point,
       IF('Trade Type' IN required_headers, nullif(replace(trade_type, e'\r\n', e'\n'), ''), NULL) AS trade_type,
       IF('Product' IN required_headers, nullif(replace(product, e'\r\n', e'\n'), ''), NULL) AS product,
       IF('Latitude' IN required_headers, latitude_number, NULL) AS latitude,
       IF('Longitude' IN required_headers, longitude_number, NULL) AS longitude,
       IF('Throughput (1000 m3/d)' IN required_headers, throughput_number, NULL) AS throughput,
       IF('Committed Volumes (1000 m3/d)' IN required_headers, committed_volume_number, NULL) AS committed_volume,
       IF('Uncommitted Volumes (1000 m3/d)' IN required_headers, uncommitted_volume_number, NULL) AS uncommitted_volume,
       IF('Available Capacity (1000 m3/d)' IN required_headers, available_capacity_number, NULL) AS available_capacity,
       IF('Reason For Variance' IN required_headers, nullif(replace(reason_for_variance, e'\r\n', e'\n'), ''), NULL)
           AS reason_for_variance
FROM accepted_throughput JOIN feed_contracts USING (feed_id)
WHERE is_current
