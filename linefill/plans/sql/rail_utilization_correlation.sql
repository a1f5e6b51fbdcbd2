-- Correlation of rail exports with the utilization of the same and of up to three earlier months.
SELECT b.basin_id, lag_months, regr_count(b.rail_m3_d, e.utilization)::BIGINT AS pair_count,
       IF(pair_count >= 3, nullif(corr(b.rail_m3_d, e.utilization), 'nan'::DOUBLE), NULL) AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM basin_takeaway_balance) b
LEFT JOIN basin_takeaway_balance e ON e.basin_id = b.basin_id AND e.month = b.month - to_months(lag_months)
GROUP BY b.basin_id, lag_months
