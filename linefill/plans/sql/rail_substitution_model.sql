-- Least squares of rail exports on this and last month's utilization, by regressing out one predictor at a time.
WITH examples AS (
    SELECT b.basin_id, b.rail_m3_d AS y, b.utilization AS x1, e.utilization AS x2, b.month < '2025-07-01' AS trains
    FROM basin_takeaway_balance b
    JOIN basin_takeaway_balance e ON e.basin_id = b.basin_id AND e.month = b.month - INTERVAL 1 MONTH
    WHERE b.rail_m3_d + b.utilization + e.utilization IS NOT NULL
), training AS (
    SELECT *, x1 - x2 * regr_slope(x1, x2) OVER basin AS own1, x2 - x1 * regr_slope(x2, x1) OVER basin AS own2
    FROM examples WHERE trains
    WINDOW basin AS (PARTITION BY basin_id)
    QUALIFY abs(corr(x1, x2) OVER basin) < 1 - 1e-12
), fits AS (
    SELECT basin_id, regr_slope(y, own1) AS slope_now, regr_slope(y, own2) AS slope_previous,
           avg(y) - slope_now * avg(x1) - slope_previous * avg(x2) AS intercept
    FROM training GROUP BY basin_id
)
SELECT basin_id, count(*) FILTER (trains) AS train_months, count(*) FILTER (NOT trains) AS test_months,
       intercept, slope_now, slope_previous,
       1 - avg(miss * miss) FILTER (trains) / nullif(var_pop(y) FILTER (trains), 0) AS r_squared,
       avg(abs(miss)) FILTER (NOT trains) AS test_mae
FROM (SELECT *, y - intercept - slope_now * x1 - slope_previous * x2 AS miss FROM examples LEFT JOIN fits USING (basin_id))
GROUP BY ALL HAVING train_months >= 24
