-- Flows whose modified z-score within their series is beyond 3.5.
WITH centred AS (
    SELECT *, median(throughput_m3_d) OVER series AS median_m3_d
    FROM product_flows
    WINDOW series AS (PARTITION BY feed_id, key_point_standard, product, trade_type_standard)
    QUALIFY count(*) OVER series >= 12
)
SELECT feed_id, row_number, date, key_point_standard, product, throughput_m3_d, median_m3_d,
       0.6745 * (throughput_m3_d - median_m3_d) / nullif(median(abs(throughput_m3_d - median_m3_d)) OVER series, 0)
           AS score
FROM centred
WINDOW series AS (PARTITION BY feed_id, key_point_standard, product, trade_type_standard)
QUALIFY abs(score) > 3.5
