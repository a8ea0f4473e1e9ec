-- Per-dimension mean of the valid embeddings, as doubles.
WITH valid AS (
    SELECT CAST(embedding AS DOUBLE[]) AS features FROM embeddings
    WHERE CAST(embedding AS DOUBLE[]) IS NOT NULL AND len(CAST(embedding AS DOUBLE[])) = 64 AND list_bool_and(list_transform(CAST(embedding AS DOUBLE[]), lambda x: coalesce(isfinite(x), false)))
),
exploded AS (
    SELECT unnest(range(features_len)) AS j, unnest(features) AS v FROM (SELECT *, len(features) AS features_len FROM valid)
),
per_dim AS (SELECT j, avg(v) AS v FROM exploded GROUP BY j),
vec AS (SELECT list(v ORDER BY j) AS mean FROM per_dim),
counts AS (SELECT count(*) AS n FROM valid)
SELECT vec.mean, counts.n FROM vec, counts WHERE counts.n > 0
