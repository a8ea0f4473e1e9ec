-- Valid points in point_id order cut into 8 contiguous shards, first shards one line longer.
WITH valid AS (SELECT point_id, features FROM points WHERE features IS NOT NULL AND len(features) = 20 AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))),
numbered AS (SELECT row_number() OVER (ORDER BY point_id) - 1 AS p, features, count(*) OVER () AS n FROM valid),
sized AS (SELECT p, features, n // 8 AS q, n % 8 AS r FROM numbered),
sharded AS (
    SELECT p, features,
           CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS shard, q, r
    FROM sized
)
SELECT CAST(shard AS INTEGER) AS shard,
       p - CASE WHEN shard < r THEN shard * (q + 1) ELSE r * (q + 1) + (shard - r) * q END + 1 AS line_no,
       array_to_string(list_transform(features, lambda x: CASE WHEN CAST(x AS VARCHAR) LIKE '%e%' THEN CASE WHEN split_part(CAST(x AS VARCHAR), 'e', 1) LIKE '%.%' THEN split_part(CAST(x AS VARCHAR), 'e', 1) ELSE split_part(CAST(x AS VARCHAR), 'e', 1) || '.0' END || 'E' || CAST(CAST(split_part(CAST(x AS VARCHAR), 'e', 2) AS INTEGER) AS VARCHAR) WHEN x <> 0 AND abs(x) < 0.001 THEN CASE WHEN x < 0 THEN '-' ELSE '' END || substr(ltrim(split_part(CAST(x AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || CASE WHEN length(ltrim(split_part(CAST(x AS VARCHAR), '.', 2), '0')) > 1 THEN substr(ltrim(split_part(CAST(x AS VARCHAR), '.', 2), '0'), 2) ELSE '0' END || 'E-' || CAST(length(split_part(CAST(x AS VARCHAR), '.', 2)) - length(ltrim(split_part(CAST(x AS VARCHAR), '.', 2), '0')) + 1 AS VARCHAR) ELSE CAST(x AS VARCHAR) END), ' ') AS line
FROM sharded
