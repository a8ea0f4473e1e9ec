-- Cost and cluster count of the starting model and of the model after each of five steps.
WITH vp AS (SELECT point_id, features FROM points WHERE features IS NOT NULL AND len(features) = 20 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))),
vparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM centroid_files WHERE file_name = 'centroids/centroid_file')
    WHERE len(t) > 0
),
start AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
           list_transform(t, lambda x: CAST(x AS DOUBLE)) AS centroid
    FROM vparsed
),
pe AS (SELECT point_id AS pid, unnest(range(20)) AS j, unnest(features) AS v FROM vp),
c0 AS (SELECT cluster_id, unnest(range(20)) AS j, unnest(centroid) AS v FROM start),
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
),
d6 AS MATERIALIZED (
    SELECT pe.pid, c.cluster_id, sum((pe.v - c.v) * (pe.v - c.v)) AS d2
    FROM pe JOIN c5 c ON c.j = pe.j GROUP BY pe.pid, c.cluster_id
),
a6 AS MATERIALIZED (
    SELECT pid, cluster_id, d2 FROM (
        SELECT pid, cluster_id, d2, row_number() OVER (PARTITION BY pid ORDER BY d2, cluster_id) AS rn FROM d6
    ) WHERE rn = 1
),
s6 AS MATERIALIZED (
    SELECT cluster_id AS old_id, count(*) AS n,
           CAST(row_number() OVER (ORDER BY cluster_id) - 1 AS INTEGER) AS cluster_id
    FROM a6 GROUP BY cluster_id
),
c6 AS MATERIALIZED (
    SELECT s.cluster_id, pe.j, avg(pe.v) AS v
    FROM a6 a JOIN pe ON pe.pid = a.pid JOIN s6 s ON s.old_id = a.cluster_id
    GROUP BY s.cluster_id, pe.j
)
SELECT 0 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c0) AS INTEGER) AS k, (SELECT sum(d2) FROM a1) AS cost
UNION ALL
SELECT 1 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c1) AS INTEGER) AS k, (SELECT sum(d2) FROM a2) AS cost
UNION ALL
SELECT 2 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c2) AS INTEGER) AS k, (SELECT sum(d2) FROM a3) AS cost
UNION ALL
SELECT 3 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c3) AS INTEGER) AS k, (SELECT sum(d2) FROM a4) AS cost
UNION ALL
SELECT 4 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c4) AS INTEGER) AS k, (SELECT sum(d2) FROM a5) AS cost
UNION ALL
SELECT 5 AS step, CAST((SELECT count(DISTINCT cluster_id) FROM c5) AS INTEGER) AS k, (SELECT sum(d2) FROM a6) AS cost
