"""Scan many text files as one table, keeping each line's file and position.

Spark splits large text files into blocks that are read in parallel, so the
1-based line number of a row is not known inside its task. Order alone needs no
number: ``scan_lines`` gives every line a ``place`` that sorts as the lines do.
Numbers take one more pass that counts the lines of each block. A window over
these counts turns them into offsets, one small row per block, which are
broadcast to the lines while there are at most ``MOST_BLOCKS`` of them, so that
no text is shuffled. Rows of one block are read in order by one task, where
``monotonically_increasing_id`` is consecutive, so the position inside a block
is the id minus the block's smallest id. File splits are planned the same way on
both reads of the scan, so the ids agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Most block offsets that are broadcast (some 10 MB). 100,000 blocks of 128 MB hold 12 TB of text.
MOST_BLOCKS = 100_000


def scan_lines(spark: SparkSession, paths: str | Iterable[str], recursive: bool = True) -> DataFrame:
    """Read text files into ``file_path, file_name, place, value``.

    ``place`` (a struct of block start and row id) orders the lines of a file.
    ``paths`` may name files or folders; folders are searched recursively.
    Every physical line gives one row, empty and white-space lines included.
    Partition columns found in folder names (``key=value``) are kept.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("row_id")
        ).alias("place"),
        "value",
        *[c for c in raw.columns if c != "value"],
    )


def read_lines(spark: SparkSession, paths: str | Iterable[str], recursive: bool = True) -> DataFrame:
    """Read text files into ``file_path, file_name, line_no, value``, as ``scan_lines`` does, with 1-based numbers."""
    scanned = scan_lines(spark, paths, recursive)
    return number_lines(scanned, line_offsets(scanned))


def line_offsets(scanned: DataFrame) -> DataFrame:
    """``file_path, block_start, offset``: what to add to a row id of each block to get its line number."""
    blocks = scanned.groupBy("file_path", F.col("place.block_start").alias("block_start")).agg(
        F.min("place.row_id").alias("first_id"), F.count(F.lit(1)).alias("rows")
    )
    before = F.sum("rows").over(Window.partitionBy("file_path").orderBy("block_start")) - F.col("rows")
    offsets = blocks.select("file_path", "block_start", (before - F.col("first_id") + 1).alias("offset"))
    few = offsets.limit(MOST_BLOCKS + 1).collect()
    if len(few) > MOST_BLOCKS:
        return offsets
    return F.broadcast(scanned.sparkSession.createDataFrame(few, offsets.schema))


def number_lines(scanned: DataFrame, offsets: DataFrame) -> DataFrame:
    """``scanned`` lines, all or some of a scan, with ``line_no`` in place of ``place``."""
    rest = [c for c in scanned.columns if c not in ("file_path", "file_name", "place")]
    placed = scanned.withColumn("block_start", F.col("place.block_start"))
    return placed.join(offsets, ["file_path", "block_start"]).select(
        "file_path", "file_name", (F.col("place.row_id") + F.col("offset")).alias("line_no"), *rest
    )


def write_lines(lines: DataFrame, text_col: str, path: str, order_by: list[str], mode: str = "errorifexists") -> None:
    """Write ``text_col`` as one text file, rows in ``order_by`` order.

    For small outputs whose size is bounded by a parameter, such as reports
    (k rows) and models (k centroids): the rows meet in one task so that the
    file keeps their order.
    """
    lines.repartition(1).sortWithinPartitions(*order_by).select(text_col).write.mode(mode).text(path)
