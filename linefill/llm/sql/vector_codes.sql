WITH RECURSIVE
vectors AS (
    SELECT vec_id, label, [floor(4096 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS x,
           len(embedding) // 8 AS width
    FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)),
parts AS (
    SELECT vec_id, label, part, x[part * width + 1 : (part + 1) * width] AS point
    FROM vectors, range(8) AS numbers(part)),
codebooks(step, part, entry, centre) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point
    FROM parts QUALIFY entry < 16
    UNION ALL
    SELECT step + 1, part, entry, IF(points IS NULL, centre,
               [floor(list_sum([point[place] FOR point IN points]) / len(points))::BIGINT
                FOR place IN generate_series(1, len(centre))])
    FROM codebooks LEFT JOIN (
        SELECT part, entry, list(point) AS points
        FROM (SELECT part, point, arg_min(entry, (list_distance(point, centre), entry)) AS entry
              FROM parts JOIN codebooks USING (part) GROUP BY vec_id, part, point)
        GROUP BY ALL) USING (part, entry)
    WHERE step < 6),
nearest AS (
    SELECT vec_id, label, part,
           min({square: list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(point, centre)]), entry: entry}) AS best
    FROM parts JOIN codebooks USING (part) WHERE step = 6 GROUP BY vec_id, label, part)
SELECT vec_id,
       string_agg(printf('%02x', best.entry), '' ORDER BY part) AS code,
       sum(best.square)::BIGINT AS error,
       (sum(sum(best.square)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM codebooks WHERE step = 6) AS codebooks_sha256
FROM nearest GROUP BY vec_id, label
