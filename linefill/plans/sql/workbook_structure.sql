-- Every production and rail delivery with its count of sheet rows and its structure error, if any.
WITH required(kind, needed) AS (VALUES
    ('production', ['month', 'nl_light', 'nl_heavy', 'on', 'nb', 'mb', 'nwt', 'sk_light', 'sk_heavy', 'ab_conv_light',
                    'ab_conv_heavy', 'ab_upgraded', 'ab_non_upgraded', 'bc_light', 'bc_cond', 'ab_cond', 'ns_cond',
                    'sk_cond', 'canada_total', 'raw_mined_bitumen', 'raw_in_situ_bitumen']),
    ('rail', ['year', 'month', 'volume_m3_per_day'])
), present AS (
    SELECT delivery_id, list(name) AS found FROM normalize_headers GROUP BY ALL
), sizes AS (
    SELECT delivery_id, 'production' AS kind, count(*) AS n FROM production_rows GROUP BY ALL
    UNION ALL SELECT delivery_id, 'rail', count(*) FROM rail_rows GROUP BY ALL
)
SELECT delivery_id, feed_id, kind, retrieved_at, coalesce(n, 0) AS sheet_rows,
       CASE WHEN headers IS NULL THEN 'file_unreadable'
            WHEN NOT list_has_all(coalesce(found, []), needed) THEN 'missing_headers' END AS structure_error
FROM deliveries JOIN feeds USING (feed_id) JOIN required USING (kind)
LEFT JOIN present USING (delivery_id) LEFT JOIN sizes USING (delivery_id, kind)
