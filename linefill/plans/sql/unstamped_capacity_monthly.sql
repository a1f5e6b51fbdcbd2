-- The published capacity table, without its transform time.
SELECT s.feed_id, delivery_id, date, pipeline_id,
       trim(IF(lower(capacity_basis) = alias_label, alias_name, lower(capacity_basis)), '_') AS capacity_basis_standard,
       pipeline_name, capacity_basis AS capacity_basis_original, capacity_scope, COLUMNS('_(m3|barrels)_d$'),
       reported_available_capacity_utilization,
       CASE WHEN NOT list_contains(stock_reasons, reason_for_variance)
            THEN upper(regexp_replace(reason_for_variance, ' *[,;] *', ', ', 'g')) END AS reason_for_variance
FROM stage_capacity s JOIN line_terms USING (feed_id) JOIN usable_throughput_deliveries USING (delivery_id)
WHERE is_current
