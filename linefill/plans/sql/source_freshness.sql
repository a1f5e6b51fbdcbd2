-- How fresh each feed's published data is.
WITH in_service AS (
    SELECT v.feed_id, delivery_id, retrieved_at, max(latest_month) FILTER (fact_table <> 'capacity') AS latest_data_month
    FROM delivery_verdicts v LEFT JOIN load_facts_by_run USING (delivery_id) WHERE is_current GROUP BY ALL
)
SELECT feed_id, source_name, kind, max(d.retrieved_at) AS last_retrieved_at, s.delivery_id AS current_delivery_id,
       count(d.delivery_id) FILTER (
           s.delivery_id IS NULL OR (d.retrieved_at, d.delivery_id) > (s.retrieved_at, s.delivery_id)) AS failed_since,
       latest_data_month,
       date_diff('month', latest_data_month, (SELECT timezone('UTC', max(retrieved_at))::DATE FROM deliveries))::INT
           AS months_behind
FROM feeds LEFT JOIN deliveries d USING (feed_id) LEFT JOIN in_service s USING (feed_id)
GROUP BY feed_id, source_name, kind, s.delivery_id, latest_data_month
