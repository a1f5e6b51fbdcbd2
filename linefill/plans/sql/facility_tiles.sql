-- The tile of every valid facility at every zoom.
SELECT zoom::INT AS zoom,
       least(floor((longitude + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
       floor((1 - atanh(sin(radians(greatest(least(latitude, 85.05), -85.05)))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
       layer_id, feature_no, pipeline_id, source_name
FROM curate_facilities, range(13) AS zooms(zoom)
