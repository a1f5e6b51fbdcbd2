-- Stretches of consecutive nearly full months: each first month with the nearest last month.
WITH full_months AS (
    SELECT feed_id, capacity_basis_original, date, reported_available_capacity_utilization AS utilization,
           max(date) OVER (PARTITION BY feed_id, capacity_basis_original) AS series_end
    FROM unstamped_capacity_monthly
    QUALIFY round(utilization, 6) >= 0.95
), marked AS (
    SELECT *, IF(lag(date) OVER series = date - INTERVAL 1 MONTH, NULL, date) AS opens
    FROM full_months WINDOW series AS (PARTITION BY feed_id, capacity_basis_original ORDER BY date)
)
SELECT feed_id, capacity_basis_original, first_month, max(date) AS last_month, count(*)::INT AS months,
       max(utilization) AS peak_utilization, bool_or(date = series_end) AS ongoing
FROM (SELECT *, max(opens) OVER (PARTITION BY feed_id, capacity_basis_original ORDER BY date) AS first_month FROM marked)
GROUP BY ALL
