-- Saved model lines parsed; centroids numbered by non-blank line within each file.
WITH vparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM centroid_files)
    WHERE len(t) > 0
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
       CASE WHEN valid THEN list_transform(t, lambda x: CAST(x AS DOUBLE)) END AS centroid, valid
FROM vparsed
