-- Deduplicated feed links that cannot enter the graph, with the first failing reason.
WITH dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links)
SELECT link_id, src, dst,
       CASE WHEN dst IS NULL THEN 'null_dst'
            WHEN src NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_src'
            ELSE 'unknown_dst' END AS reason
FROM dedup
WHERE dst IS NULL
   OR src NOT IN (SELECT node_id FROM web_nodes)
   OR dst NOT IN (SELECT node_id FROM web_nodes)
