-- The interrupted run resumed from its last complete saved model (out/step_1, after the
-- second step): the remaining three steps. Saved step files are numbered from 0.
WITH lparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM vector_lines)
    WHERE len(t) > 0
),
tp AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS point_id,
           list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features
    FROM lparsed WHERE valid
),
vparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM centroid_files WHERE file_name = 'out/step_1')
    WHERE len(t) > 0
),
start AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
           list_transform(t, lambda x: CAST(x AS DOUBLE)) AS centroid
    FROM vparsed
),
pe AS (SELECT point_id AS pid, unnest(range(20)) AS j, unnest(features) AS v FROM tp),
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
)
SELECT c.cluster_id, list(c.v ORDER BY c.j) AS centroid, s.n
FROM c3 c JOIN s3 s USING (cluster_id)
GROUP BY c.cluster_id, s.n
