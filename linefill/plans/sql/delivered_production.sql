-- The production facts of every usable delivery.
SELECT c.feed_id, delivery_id, month, field AS oil_type, value AS m3_per_day, value * 6.2898 AS barrels_per_day,
       CASE WHEN field LIKE '%heavy' THEN 'constrained' WHEN field LIKE '%upgraded' THEN 'semi_constrained'
            WHEN field LIKE '%light' THEN 'unconstrained' ELSE 'support' END AS constraint_category,
       is_current
FROM production_cells c JOIN workbook_verdicts USING (delivery_id)
ANTI JOIN (SELECT * FROM production_row_issues WHERE severity = 'error') USING (delivery_id, row_number)
WHERE NOT fatal
  AND field IN ('sk_light', 'sk_heavy', 'ab_conv_light', 'ab_conv_heavy', 'ab_upgraded', 'ab_non_upgraded', 'ab_cond')
