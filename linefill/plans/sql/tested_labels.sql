-- Each label of a throughput row that is held against a list, with the values allowed for it.
SELECT delivery_id, row_no, feed_id, is_helper, unnest([
    {rule: 'company', label: tidy_company, allowed: [contract_company]},
    {rule: 'pipeline', label: tidy_pipeline_name, allowed: [contract_pipeline]},
    {rule: 'key_point', label: tidy_key_point, allowed: key_points},
    {rule: 'product', label: tidy_product, allowed: ['domestic heavy', 'domestic light', 'domestic light / ngl',
                                                     'foreign light', 'refined petroleum products', 'total']},
    {rule: 'direction_of_flow', label: tidy_direction_of_flow, allowed: ['north', 'south', 'east', 'west']},
    {rule: 'trade_type', label: tidy_trade_type, allowed: ['import', 'export', 'intracanada', 'intracanada / export']}
], max_depth := 2)
FROM throughput_values
