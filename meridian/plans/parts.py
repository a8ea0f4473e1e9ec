"""Rank parts by how often bulk orders lead from one part to the next.

A link runs from part a to part b for every pair of lines of one order where
b's line number follows a's and a's quantity exceeds 45; repeated pairs count
again, and pairs with a missing field or a part not in the part table are
dropped. The self-join is an equi-join on ``(order, line number)``, with the
quantity filter pushed into the scan of the left side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.operators.pagerank import pagerank
from meridian.operators.ranking import top_ranks

BULK_QUANTITY = 45


def part_links(lineitem: DataFrame, parts: DataFrame, bulk_quantity: float = BULK_QUANTITY) -> DataFrame:
    """``src, dst`` part links between consecutive lines of bulk orders."""
    a = lineitem.where(F.col("l_quantity") > bulk_quantity).select(
        F.col("l_orderkey").alias("o"), (F.col("l_linenumber") + 1).alias("next_line"), F.col("l_partkey").alias("src")
    )
    b = lineitem.select(F.col("l_orderkey").alias("o"), F.col("l_linenumber").alias("next_line"), F.col("l_partkey").alias("dst"))
    links = a.join(b, ["o", "next_line"]).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ids = parts.select(F.col("p_partkey").alias("id"))
    links = links.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return links.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def part_graph_pagerank(lineitem: DataFrame, parts: DataFrame, k: int = 10, iterations: int = 10,
                        damping: float = 0.85) -> DataFrame:
    """``position, node, rank`` of the k most central parts."""
    nodes = parts.select(F.col("p_partkey").alias("node")).where(F.col("node").isNotNull())
    ranks = pagerank(nodes, part_links(lineitem, parts), iterations, damping, validate=False)
    return top_ranks(ranks, k, "asc")


def part_graph_pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten parts by PageRank on the bulk-order graph."""
    return part_graph_pagerank(
        spark.read.parquet(session.table(data_dir, "lineitem")), spark.read.parquet(session.table(data_dir, "part"))
    )
