WITH vectors AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS x
    FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)),
sums AS (
    SELECT place, count(*) AS n, sum(entry) AS total
    FROM (SELECT unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM (SELECT DISTINCT x FROM vectors))
    GROUP BY place)
SELECT vec_id, n, sum((n * x[place] - total) * (n * x[place] - total))::BIGINT AS deviation
FROM vectors, sums GROUP BY vec_id, n
