-- Point rows with unusable vectors and the first reason that applies.
SELECT point_id, reason FROM (
    SELECT point_id,
           CASE WHEN features IS NULL THEN 'null'
                WHEN len(features) <> 20 THEN 'length'
                WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
                WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'non_finite'
           END AS reason
    FROM points
) WHERE reason IS NOT NULL
