-- Keyed vectors and points (with a vector) in one keyed table, tagged by source.
SELECT key, features, 'keyed_vectors' AS source FROM keyed_vectors
UNION ALL
SELECT point_id AS key, features, 'points' AS source FROM points WHERE features IS NOT NULL
