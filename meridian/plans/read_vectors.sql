-- Point text lines parsed into 20-number vectors; bad lines flagged.
WITH vparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM vector_lines)
    WHERE len(t) > 0
)
SELECT file_name, line_no,
       CASE WHEN valid THEN list_transform(t, lambda x: CAST(x AS DOUBLE)) END AS features, valid
FROM vparsed
