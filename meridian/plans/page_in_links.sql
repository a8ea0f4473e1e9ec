-- Links into each page that has any: count, distinct sources, self-links.
WITH nodes AS (SELECT node_id AS node FROM web_nodes),
dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links),
links AS (
    SELECT src, dst FROM dedup
    WHERE dst IS NOT NULL AND src IN (SELECT node FROM nodes) AND dst IN (SELECT node FROM nodes)
)
SELECT dst AS node_id, count(*) AS in_links, count(DISTINCT src) AS distinct_sources,
       count(*) FILTER (WHERE src = dst) AS self_links
FROM links GROUP BY dst
