-- Stretches of absent months inside each flow series.
SELECT feed_id, key_point_standard, product, (date + INTERVAL 1 MONTH)::DATE AS gap_start,
       (resumed - INTERVAL 1 MONTH)::DATE AS gap_end, (date_diff('month', date, resumed) - 1)::INT AS months
FROM (SELECT *, lead(date) OVER (PARTITION BY feed_id, key_point_standard, product ORDER BY date) AS resumed
      FROM product_flows)
WHERE resumed > date + INTERVAL 1 MONTH
