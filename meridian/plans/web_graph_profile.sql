-- One-row profile of the crawl tables.
WITH nodes AS (SELECT node_id AS node FROM web_nodes),
dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links),
links AS (
    SELECT src, dst FROM dedup
    WHERE dst IS NOT NULL AND src IN (SELECT node FROM nodes) AND dst IN (SELECT node FROM nodes)
)
SELECT
    (SELECT count(*) FROM web_nodes) AS nodes,
    (SELECT count(*) FROM web_links) AS link_rows,
    (SELECT count(*) FROM dedup) AS links,
    (SELECT count(*) FROM web_links) - (SELECT count(*) FROM dedup) AS redelivered_rows,
    (SELECT count(*) FROM dedup WHERE dst IS NULL) AS null_dst,
    (SELECT count(*) FROM dedup WHERE dst IS NOT NULL) - (SELECT count(*) FROM links) AS unknown_ends,
    (SELECT count(*) FROM links) AS kept_links,
    (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS parallel_links,
    (SELECT count(*) FROM links WHERE src = dst) AS self_loops,
    (SELECT count(*) FROM nodes WHERE node NOT IN (SELECT src FROM links)) AS dangling,
    (SELECT count(*) FROM nodes WHERE node NOT IN (SELECT dst FROM links)) AS no_in_links
