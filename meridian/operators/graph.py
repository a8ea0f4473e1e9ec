"""Graph building blocks over adjacency lists and edge tables.

``adjacency`` is ``node, out_links ARRAY<BIGINT>`` (an empty list is a dangling
node); ``edges`` is one row per link. Every function is a DataFrame
transformation; aggregations are two-phase (partial per task, then final), so
a hub that is the target of a large share of links costs one partial count per
task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_adjacency(parsed: DataFrame) -> DataFrame:
    """One list per node: the valid line with the greatest ``(file_name, line_no)`` wins.

    Lists are never merged, deduplicated or sorted; a later lone-id line makes
    the node dangling. Gives ``node, out_links, file_name, line_no``.
    """
    best = (
        parsed.where(F.col("valid"))
        .groupBy("node")
        .agg(
            F.max_by(
                F.struct("out_links", "file_name", "line_no"),
                F.struct("file_name", "line_no"),
            ).alias("w")
        )
    )
    return best.select("node", "w.out_links", "w.file_name", "w.line_no")


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One row per list entry: ``src, pos, dst, out_degree``; repeats and self-loops kept."""
    return adjacency.select(
        F.col("node").alias("src"),
        F.posexplode("out_links").alias("pos", "dst"),
        F.size("out_links").alias("out_degree"),
    )


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``node, out_degree``: list length, repeats included, 0 when dangling."""
    return adjacency.select("node", F.size("out_links").cast("bigint").alias("out_degree"))


def dangling_nodes(adjacency: DataFrame) -> DataFrame:
    """Nodes whose list is empty."""
    return adjacency.where(F.size("out_links") == 0).select("node")


def node_count(adjacency: DataFrame) -> int:
    """N, the number of nodes (a scalar for the Spark driver)."""
    return adjacency.select("node").count()


def dangling_mass(ranks: DataFrame, dangling: DataFrame) -> DataFrame:
    """One row ``dangling_nodes, mass``: how many nodes pass no rank on and the rank they hold.

    ``ranks`` is ``node, rank``; ``dangling`` lists the nodes without kept
    links. The semi-join and the sum are partial per task; mass is 0 when no
    node is dangling.
    """
    held = ranks.join(dangling.select("node"), "node", "left_semi")
    return held.agg(
        F.count(F.lit(1)).alias("dangling_nodes"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass")
    )


def linked_pairs(adjacency: DataFrame) -> DataFrame:
    """``src, dst, w``: every linked pair once, with its repeats in the list of ``src``.

    Merge first, then look targets up: a grouping by target right after such a
    join would keep Spark from splitting the join at a hub.
    """
    return to_edges(adjacency).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def unknown_targets(adjacency: DataFrame) -> DataFrame:
    """Links whose target begins no list: ``src, dst, n`` with n the repeats in src's list."""
    nodes = adjacency.select(F.col("node").alias("dst"))
    return linked_pairs(adjacency).join(nodes, "dst", "left_anti").select("src", "dst", F.col("w").alias("n"))


def known_pairs(adjacency: DataFrame) -> DataFrame:
    """``src, dst, w``: the linked pairs whose target is a node."""
    nodes = adjacency.select(F.col("node").alias("dst"))
    return linked_pairs(adjacency).join(nodes, "dst", "left_semi").select("src", "dst", "w")


def degrees(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, out_degree, distinct_out, in_degree`` for every node.

    ``pairs`` are ``src, dst, w`` between nodes, as ``known_pairs`` gives them;
    repeats count in the degrees and once in ``distinct_out``.
    """
    out = pairs.groupBy(F.col("src").alias("node")).agg(
        F.sum("w").alias("out_degree"), F.count(F.lit(1)).alias("distinct_out")
    )
    inn = pairs.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_degree"))
    return (
        nodes.select("node")
        .join(out, "node", "left")
        .join(inn, "node", "left")
        .select(
            "node",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("distinct_out", F.lit(0)).cast("bigint").alias("distinct_out"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )
