"""Connected components of a link table, by repeated contraction.

Each round gives every node a fresh random priority, maps it to the first of
itself and its neighbours, and replaces both ends of every link by what they map
to. On average that leaves at most about half of the nodes that have links, even
where links form long chains, so few rounds are needed. The maps are then joined
from the last, which is the smallest, to the first. All state is written to the
shared storage after each round and nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.llm.batches import stored


def components(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that a link joins to another one; nodes of a component share their root, one of them."""
    folder = session.run_folder(spark, "components")
    left = stored(spark, links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), folder, "links-0")
    maps = []
    while not left.isEmpty():
        turn = F.lit(len(maps))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b", turn)).alias("b"))
        first = F.when(F.xxhash64("b", turn) < F.xxhash64("a", turn), F.col("b")).otherwise(F.col("a"))
        maps.append(stored(spark, near.select("a", first.alias("to")), folder, f"map-{len(maps)}"))
        ends = maps[-1].select(F.col("a").alias("b"), F.col("to").alias("end"))
        left = left.join(maps[-1], "a").select(F.col("to").alias("a"), "b").join(ends, "b").select("a", F.col("end").alias("b"))
        left = stored(spark, left.filter("a <> b").distinct(), folder, f"links-{len(maps)}")
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = maps.pop().select(F.col("a").alias("node"), F.col("to").alias("root"))
    while maps:
        step = maps.pop()
        roots = step.join(roots, step["to"] == roots.node, "left").select(F.col("a").alias("node"), F.coalesce("root", "to").alias("root"))
    return stored(spark, roots, folder, "roots")
