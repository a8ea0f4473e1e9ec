-- Per point file: all, blank, invalid and valid lines.
WITH vparsed AS (
    SELECT file_name, line_no, t,
           len(t) = 20 AND list_bool_and(list_transform(t, lambda x: (regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) AS valid
    FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS t FROM vector_lines)
    WHERE len(t) > 0
)
SELECT a.file_name, a.lines,
       a.lines - coalesce(p.invalid, 0) - coalesce(p.valid, 0) AS blank,
       coalesce(p.invalid, 0) AS invalid, coalesce(p.valid, 0) AS valid
FROM (SELECT file_name, count(*) AS lines FROM vector_lines GROUP BY file_name) a
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE NOT valid) AS invalid, count(*) FILTER (WHERE valid) AS valid
           FROM vparsed GROUP BY file_name) p USING (file_name)
