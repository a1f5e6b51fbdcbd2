-- How often each variance cause is given.
SELECT cause, count(*) AS mentions, count(DISTINCT feed_id) AS feed_count, min(date) AS first_month,
       max(date) AS latest_month, avg(reported_available_capacity_utilization) AS mean_utilization
FROM (SELECT DISTINCT *, trim(unnest(string_split(reason_for_variance, ',')), ' ') AS cause
      FROM unstamped_capacity_monthly)
WHERE cause <> ''
GROUP BY ALL
