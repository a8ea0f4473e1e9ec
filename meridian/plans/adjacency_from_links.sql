-- Per page, the targets of its kept links sorted ascending, repeats kept.
WITH nodes AS (SELECT node_id AS node FROM web_nodes),
dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links),
links AS (
    SELECT src, dst FROM dedup
    WHERE dst IS NOT NULL AND src IN (SELECT node FROM nodes) AND dst IN (SELECT node FROM nodes)
)
SELECT n.node AS node_id, coalesce(l.out_links, []::BIGINT[]) AS out_links
FROM nodes n
LEFT JOIN (SELECT src, list(dst ORDER BY dst) AS out_links FROM links GROUP BY src) l ON l.src = n.node
