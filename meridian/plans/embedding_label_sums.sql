-- Element-wise sums and counts of the valid embeddings (as doubles) per label.
WITH valid AS (
    SELECT label, CAST(embedding AS DOUBLE[]) AS features FROM embeddings
    WHERE CAST(embedding AS DOUBLE[]) IS NOT NULL AND len(CAST(embedding AS DOUBLE[])) = 64 AND list_bool_and(list_transform(CAST(embedding AS DOUBLE[]), lambda x: coalesce(isfinite(x), false)))
),
exploded AS (
    SELECT label, unnest(range(features_len)) AS j, unnest(features) AS v FROM (SELECT *, len(features) AS features_len FROM valid)
),
per_dim AS (SELECT label, j, sum(v) AS v FROM exploded GROUP BY label, j),
vec AS (SELECT label, list(v ORDER BY j) AS vector_sum FROM per_dim GROUP BY label),
counts AS (SELECT label, count(*) AS n FROM valid GROUP BY label)
SELECT vec.label, vec.vector_sum, counts.n FROM vec JOIN counts ON vec.label IS NOT DISTINCT FROM counts.label
