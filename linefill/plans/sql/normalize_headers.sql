-- The column name of every delivered header. DuckDB has no compatibility decomposition; mapping superscript digits
-- and the no-break space covers what rail headers hold.
WITH listed AS (
    SELECT delivery_id, kind, generate_subscripts(headers, 1)::INT AS position, unnest(headers) AS header
    FROM deliveries JOIN feeds USING (feed_id)
), lowered AS (
    SELECT *, replace(lower(regexp_replace(IF(kind = 'rail', translate(header, '¹²³' || chr(160), '123 '), header),
                                           '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ' ', '_') AS plain
    FROM listed
), named AS (
    SELECT delivery_id, position, header,
           CASE kind WHEN 'production' THEN replace(plain, '-', '_')
                     WHEN 'throughput' THEN translate(plain, '-/()', '__')
                     ELSE translate(plain, e'\n()', '_') END AS name
    FROM lowered
)
SELECT *, count(name) OVER (PARTITION BY delivery_id, name) > 1 AS repeated FROM named
