-- The 20 pages with the most distinct in-links of the feed (exact counts; lower id first on ties).
SELECT node_id, approx_in_links FROM (
    SELECT dst AS node_id, count(DISTINCT link_id) AS approx_in_links FROM web_links
    WHERE dst IS NOT NULL GROUP BY dst
) ORDER BY approx_in_links DESC, node_id ASC LIMIT 20
