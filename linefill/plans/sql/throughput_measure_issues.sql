-- Coordinate, volume, capacity and variance reason errors of product rows.
SELECT delivery_id, row_no AS row_number, rule, field
FROM throughput_values, LATERAL (VALUES
    ('latitude', 'latitude', latitude_number BETWEEN 0 AND 90),
    ('longitude', 'longitude', longitude_number BETWEEN -180 AND 0),
    ('throughput', 'throughput', throughput_number >= 0),
    ('volume_metric', 'committed_volume', tidy_committed_volume = '' OR committed_volume_number >= 0),
    ('volume_metric', 'uncommitted_volume', tidy_uncommitted_volume = '' OR uncommitted_volume_number >= 0),
    ('capacity_metric', 'nameplate_capacity', tidy_nameplate_capacity = '' OR nameplate_capacity_number > 0),
    ('capacity_metric', 'available_capacity', tidy_available_capacity = '' OR available_capacity_number > 0),
    ('available_capacity', 'available_capacity', report_style <> 'total_row' OR available_capacity_number > 0),
    ('reason_for_variance', 'reason_for_variance',
     coalesce(reason_for_variance, '') = '' OR tidy_reason_for_variance <> '')
) checks(rule, field, passes)
WHERE NOT is_helper AND passes IS NOT TRUE
