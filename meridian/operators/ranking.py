"""Ordering ranks: top-k reports, full sorts with positions, and quantiles.

Ranks computed in different summation orders differ in the last bits. Ranks
therefore tie when they agree within ``AGREE`` relative: in rank order, a new
group begins where the step down from the rank before is larger, and the node id
orders the rows of a group.

Top-k keeps the best k rows per task, never sorting the table. The full sort is
range-partitioned; positions come from per-partition counts, and groups from
windows over blocks of rows, not from a window over one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGREE = 1e-12

# Rows per window when a sorted table is cut into groups of ties.
BLOCK_ROWS = 1_000_000


def _by_id(id_col: str, ties: str) -> Column:
    if ties not in ("asc", "desc"):
        raise ValueError("ties must be 'asc' (lower id first) or 'desc' (higher id first)")
    return F.col(id_col).asc() if ties == "asc" else F.col(id_col).desc()


def top_ranks(ranks: DataFrame, k: int = 10, ties: str = "asc", id_col: str = "node",
              rank_col: str = "rank") -> DataFrame:
    """The first ``min(k, N)`` rows by rank, with ``position`` 1..k.

    ``ties='asc'`` puts the lower id first among equal ranks; ``'desc'`` the
    higher. Only k rows ever leave the tasks.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    by_id = _by_id(id_col, ties)
    last = ranks.orderBy(F.col(rank_col).desc()).limit(k).agg(F.min(rank_col)).first()[0]
    # Rows above the k-th rank are fewer than k; of those that tie with it, k are enough.
    margin = abs(last or 0.0) * AGREE
    above = ranks.where(F.col(rank_col) > F.lit(last) + margin)
    level = ranks.where(F.abs(F.col(rank_col) - F.lit(last)) <= margin).orderBy(by_id).limit(k)
    down = Window.orderBy(F.col(rank_col).desc())
    before = F.lag(rank_col).over(down)
    few = above.unionByName(level).withColumn("_new", (before - F.col(rank_col) > F.abs(before) * AGREE).cast("int"))
    few = few.withColumn("_group", F.coalesce(F.sum("_new").over(down.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    placed = few.withColumn("position", F.row_number().over(Window.orderBy("_group", by_id)).cast("int"))
    return placed.where(F.col("position") <= k).select("position", *ranks.columns).orderBy("position")


def sort_ranks(ranks: DataFrame, ties: str = "asc", id_col: str = "node", rank_col: str = "rank") -> DataFrame:
    """Every row in rank order with a 1-based ``position`` (BIGINT).

    A first sort, by rank alone, finds the groups of ties; a second one orders
    the rows by group and id. No window holds more than ``BLOCK_ROWS`` rows.
    """
    by_id = _by_id(id_col, ties)
    rows = with_positions(ranks.orderBy(F.col(rank_col).desc())).withColumn("_block", F.floor((F.col("position") - 1) / BLOCK_ROWS))
    # One row per block: the rank that the next block follows on.
    blocks = rows.groupBy("_block").agg(F.min(rank_col).alias("_last"))
    rows = rows.join(F.broadcast(blocks.select((F.col("_block") + 1).alias("_block"), "_last")), "_block", "left")
    within = Window.partitionBy("_block").orderBy("position")
    before = F.coalesce(F.lag(rank_col).over(within), F.col("_last"))
    new = before.isNull() | (before - F.col(rank_col) > F.abs(before) * AGREE)
    rows = rows.withColumn("_start", F.when(new, F.col("position")))
    starts = rows.groupBy("_block").agg(F.max("_start").alias("_start"))
    carried = starts.select(
        "_block", F.max("_start").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")
    )
    group = F.coalesce(F.max("_start").over(within), F.col("_carried"))
    grouped = rows.join(F.broadcast(carried), "_block").withColumn("_group", group)
    return with_positions(grouped.orderBy("_group", by_id).select(*ranks.columns))


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Add ``position`` 1..N to a sorted DataFrame without a single-partition window."""
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint(eager=True)
    parts = tagged.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = parts.select(
        "_part", "_first", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")
    )
    # One offset row per partition of the sorted data: bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("position"), *sorted_df.columns
    )


def rank_quantiles(ranks: DataFrame, qs: list[float], rank_col: str = "rank", accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles ``q, rank_at`` with a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    the rank error is at most N/accuracy.
    """
    row = ranks.agg(F.percentile_approx(rank_col, qs, accuracy).alias("v"))
    return row.select(
        F.posexplode("v").alias("i", "rank_at")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "rank_at")
