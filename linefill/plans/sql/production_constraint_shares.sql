-- Each constraint category's share of the month and its growth in a year.
WITH sums AS (
    SELECT feed_id, month, constraint_category, sum(m3_per_day) AS m3_per_day
    FROM unstamped_production_monthly GROUP BY ALL
)
SELECT s.*, s.m3_per_day / nullif(sum(s.m3_per_day) OVER (PARTITION BY s.feed_id, s.month), 0) AS share,
       s.m3_per_day / nullif(e.m3_per_day, 0) AS ratio_to_year_ago
FROM sums s
LEFT JOIN sums e ON e.feed_id = s.feed_id AND e.constraint_category = s.constraint_category
                AND e.month = s.month - INTERVAL 12 MONTH
