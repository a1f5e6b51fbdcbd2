-- What is mapped and reported of each line.
WITH lines AS (
    SELECT feed_id, company, coalesce(pipeline_id, lower(pipeline_name)) AS pipeline_id,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(pipeline_name, ' ')], ' ') AS name
    FROM feed_contracts
), shapes AS (
    SELECT feed_id, count(*) FILTER (geometry_role = 'corridor') AS corridors,
           count(*) FILTER (geometry_role = 'facility') AS facilities,
           string_agg(DISTINCT provider, ', ' ORDER BY provider) AS attribution
    FROM validate_geometry JOIN geo_layers USING (layer_id) WHERE valid GROUP BY ALL
), places AS (
    SELECT feed_id, count(*) AS locations FROM key_point_locations GROUP BY ALL
), months AS (
    SELECT feed_id, min(date) AS first_month, max(date) AS latest_month FROM unstamped_flow_monthly GROUP BY ALL
), in_service AS (
    SELECT feed_id, retrieved_at FROM throughput_structure WHERE is_current
), systems AS (
    SELECT DISTINCT ON (feed_id) feed_id, date, reported_available_capacity_utilization AS utilization
    FROM unstamped_capacity_monthly WHERE capacity_scope = 'system' ORDER BY feed_id, date DESC
)
SELECT feed_id, pipeline_id, name AS pipeline_name, company, count(*) OVER (PARTITION BY pipeline_id) > 1 AS id_shared,
       coalesce(locations, 0) AS locations, coalesce(corridors, 0) AS corridors, coalesce(facilities, 0) AS facilities,
       attribution, first_month, latest_month, retrieved_at AS date_retrieved_utc,
       date AS system_month, utilization AS system_utilization
FROM lines LEFT JOIN shapes USING (feed_id) LEFT JOIN places USING (feed_id) LEFT JOIN months USING (feed_id)
LEFT JOIN in_service USING (feed_id) LEFT JOIN systems USING (feed_id)
