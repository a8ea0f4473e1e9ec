"""The text top-k rank report.

Report: a header line, then one ``<id> : <rank>`` line per position, every
line ending in a tab; ranks use Java's double form (``0.0026895249``,
``1.0E-4``), which is what Spark's cast of a double to a string gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.lines import read_lines, write_lines

# The report's header line; the count is the report's k.
REPORT_HEADER = "Top {k} URLs with Highest Page Rank values. \t"


def rank_report_lines(top: DataFrame, k: int, id_col: str = "node") -> DataFrame:
    """Report lines from a ``position, <id_col>, rank`` top-k table.

    Gives ``position, <id_col>, rank, line`` with the header at position 0
    (id and rank null there).
    """
    spark = top.sparkSession
    rows = top.select(
        F.col("position").cast("int").alias("position"),
        F.col(id_col).cast("bigint").alias(id_col),
        F.col("rank").cast("double").alias("rank"),
        F.concat(F.col(id_col).cast("string"), F.lit(" : "), F.col("rank").cast("string"), F.lit("\t")).alias("line"),
    )
    header = spark.createDataFrame(
        [(0, None, None, REPORT_HEADER.format(k=k))], f"position INT, {id_col} BIGINT, rank DOUBLE, line STRING"
    )
    return header.unionByName(rows)


def write_rank_report(report_lines: DataFrame, path: str) -> None:
    """Write report lines as one text file in position order (k + 1 rows)."""
    write_lines(report_lines, "line", path, ["position"])


def read_rank_report(spark: SparkSession, path: str) -> DataFrame:
    """``position, node, rank`` of a written report; its header gives no row."""
    field = lambda i: F.regexp_extract("value", r"^(-?[0-9]+) : (\S+)\t$", i)
    return read_lines(spark, path).where("line_no > 1").select(
        (F.col("line_no") - 1).cast("int").alias("position"), field(1).cast("bigint").alias("node"), field(2).cast("double").alias("rank")
    )
