-- The top-10 text report of the crawl's ranks: header at position 0, then one line per page.
WITH nodes AS (SELECT node_id AS node FROM web_nodes),
dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links),
links AS (
    SELECT src, dst FROM dedup
    WHERE dst IS NOT NULL AND src IN (SELECT node FROM nodes) AND dst IN (SELECT node FROM nodes)
),
deg AS (
    SELECT n.node, count(l.src) AS out_degree
    FROM nodes n LEFT JOIN links l ON l.src = n.node
    GROUP BY n.node
),
cnt AS (SELECT count(*)::DOUBLE AS n FROM nodes),
r0 AS (SELECT node, 1.0::DOUBLE / (SELECT n FROM cnt) AS rank FROM nodes),
r1 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r0 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r0 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r2 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r1 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r1 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r3 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r2 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r2 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r4 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r3 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r3 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r5 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r4 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r4 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r6 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r5 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r5 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r7 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r6 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r6 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r8 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r7 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r7 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r9 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r8 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r8 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
r10 AS MATERIALIZED (
    SELECT d.node,
           (1 - 0.85::DOUBLE) / c.n + 0.85::DOUBLE * (coalesce(i.inbound, 0) + m.mass / c.n) AS rank
    FROM deg d
    CROSS JOIN cnt c
    CROSS JOIN (SELECT coalesce(sum(r.rank), 0) AS mass FROM r9 r JOIN deg x USING (node) WHERE x.out_degree = 0) m
    LEFT JOIN (
        SELECT l.dst AS node, sum(r.rank / x.out_degree) AS inbound
        FROM links l JOIN r9 r ON r.node = l.src JOIN deg x ON x.node = l.src
        GROUP BY l.dst
    ) i ON i.node = d.node
),
top AS (
    SELECT row_number() OVER (ORDER BY round(rank / pow(10, floor(log10(rank)) - 11)) * pow(10, floor(log10(rank)) - 11) DESC, node ASC) AS position, node, rank FROM r10
)
SELECT 0 AS position, NULL::BIGINT AS node_id, NULL::DOUBLE AS rank,
       'Top 10 URLs with Highest Page Rank values. ' || chr(9) AS line
UNION ALL
SELECT CAST(position AS INTEGER), node, rank,
       CAST(node AS VARCHAR) || ' : ' || CASE WHEN CAST(rank AS VARCHAR) LIKE '%e%' THEN CASE WHEN split_part(CAST(rank AS VARCHAR), 'e', 1) LIKE '%.%' THEN split_part(CAST(rank AS VARCHAR), 'e', 1) ELSE split_part(CAST(rank AS VARCHAR), 'e', 1) || '.0' END || 'E' || CAST(CAST(split_part(CAST(rank AS VARCHAR), 'e', 2) AS INTEGER) AS VARCHAR) WHEN rank <> 0 AND abs(rank) < 0.001 THEN CASE WHEN rank < 0 THEN '-' ELSE '' END || substr(ltrim(split_part(CAST(rank AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || CASE WHEN length(ltrim(split_part(CAST(rank AS VARCHAR), '.', 2), '0')) > 1 THEN substr(ltrim(split_part(CAST(rank AS VARCHAR), '.', 2), '0'), 2) ELSE '0' END || 'E-' || CAST(length(split_part(CAST(rank AS VARCHAR), '.', 2)) - length(ltrim(split_part(CAST(rank AS VARCHAR), '.', 2), '0')) + 1 AS VARCHAR) ELSE CAST(rank AS VARCHAR) END || chr(9)
FROM top WHERE position <= 10
