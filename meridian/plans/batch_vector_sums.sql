-- Element-wise sums and counts of the valid points per load batch.
WITH valid AS (SELECT batch, features FROM points WHERE features IS NOT NULL AND len(features) = 20 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))),
exploded AS (
    SELECT batch, unnest(range(features_len)) AS j, unnest(features) AS v FROM (SELECT *, len(features) AS features_len FROM valid)
),
per_dim AS (SELECT batch, j, sum(v) AS v FROM exploded GROUP BY batch, j),
vec AS (SELECT batch, list(v ORDER BY j) AS vector_sum FROM per_dim GROUP BY batch),
counts AS (SELECT batch, count(*) AS n FROM valid GROUP BY batch)
SELECT vec.batch, vec.vector_sum, counts.n FROM vec JOIN counts USING (batch)
