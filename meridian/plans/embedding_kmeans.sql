-- Five Lloyd steps on the valid embeddings from the valid rows with vec_id below 10.
WITH ve AS (
    SELECT vec_id AS point_id, CAST(embedding AS DOUBLE[]) AS features FROM embeddings
    WHERE CAST(embedding AS DOUBLE[]) IS NOT NULL AND len(CAST(embedding AS DOUBLE[])) = 64 AND list_bool_and(list_transform(CAST(embedding AS DOUBLE[]), lambda x: coalesce(isfinite(x), false)))
),
start AS (
    SELECT CAST(row_number() OVER (ORDER BY point_id) - 1 AS INTEGER) AS cluster_id, features AS centroid
    FROM ve WHERE point_id < 10
),
pe AS (SELECT point_id AS pid, unnest(range(64)) AS j, unnest(features) AS v FROM ve),
c0 AS (SELECT cluster_id, unnest(range(64)) AS j, unnest(centroid) AS v FROM start),
d1 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c0 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a1 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d1
    ) WHERE rn = 1
),
s1 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a1 GROUP BY cluster_id
),
c1 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a1 a JOIN pe ON pe.pid = a.pid JOIN s1 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
),
d2 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c1 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a2 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d2
    ) WHERE rn = 1
),
s2 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a2 GROUP BY cluster_id
),
c2 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a2 a JOIN pe ON pe.pid = a.pid JOIN s2 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
),
d3 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c2 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a3 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d3
    ) WHERE rn = 1
),
s3 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a3 GROUP BY cluster_id
),
c3 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a3 a JOIN pe ON pe.pid = a.pid JOIN s3 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
),
d4 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c3 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a4 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d4
    ) WHERE rn = 1
),
s4 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a4 GROUP BY cluster_id
),
c4 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a4 a JOIN pe ON pe.pid = a.pid JOIN s4 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
),
d5 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c4 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a5 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d5
    ) WHERE rn = 1
),
s5 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a5 GROUP BY cluster_id
),
c5 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a5 a JOIN pe ON pe.pid = a.pid JOIN s5 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
)
SELECT c.cluster_id, list(c.v ORDER BY c.j) AS centroid, s.n
FROM c5 c JOIN s5 s USING (cluster_id)
GROUP BY c.cluster_id, s.n
