"""Adjacency-list text: ``node target target ...`` per line.

Parsing is a pure column transformation of a lines table, so it runs in the
scan's own stage and scales with the input. A line is valid when every token
is a decimal integer (ASCII digits, optionally after one '-') that fits in a
BIGINT; its first token is the node and the rest are its out-links, in order,
repeats and self-loops kept. Blank lines give no row. Invalid lines keep their
file and line number and carry an error, so a job can quarantine them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import all_integer_tokens, first_bad_integer_token, integer_tokens, tokens
from meridian.sources.lines import read_lines

ADJACENCY_COLUMNS = ["file_name", "line_no", "node", "out_links", "valid", "error"]


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a ``file_name, line_no, <line_col>`` table into adjacency rows.

    Gives ``file_name, line_no, node, out_links, valid, error``; node and
    out_links are null on invalid lines, and error is null exactly when valid.
    """
    toks = lines.select("file_name", "line_no", tokens(line_col).alias("toks"))
    toks = toks.where(F.size("toks") > 0)
    valid = all_integer_tokens(F.col("toks"))
    return toks.select(
        "file_name",
        "line_no",
        F.when(valid, F.col("toks")[0].cast("bigint")).alias("node"),
        F.when(valid, integer_tokens(F.slice("toks", 2, F.size("toks") - 1))).alias("out_links"),
        valid.alias("valid"),
        F.when(
            ~valid,
            F.concat(F.lit("not a 64-bit integer id: '"), first_bad_integer_token(F.col("toks")), F.lit("'")),
        ).alias("error"),
    )


def read_adjacency(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read adjacency text files into parsed rows (see ``parse_adjacency``)."""
    lines = read_lines(spark, paths).select("file_path", "line_no", "value")
    return parse_adjacency(lines.withColumnRenamed("file_path", "file_name"), "value")


def adjacency_text(adjacency: DataFrame, node_col: str = "node", links_col: str = "out_links") -> DataFrame:
    """One text line per node: the node id then its targets, single spaces."""
    node = F.col(node_col).cast("string")
    links = F.array_join(F.col(links_col).cast("array<string>"), " ")
    return adjacency.select(
        node_col,
        F.when(F.size(links_col) > 0, F.concat_ws(" ", node, links)).otherwise(node).alias("line"),
    )


def write_adjacency(adjacency: DataFrame, path: str, node_col: str = "node", links_col: str = "out_links") -> None:
    """Write adjacency lists as text files, one line per node, in parallel."""
    adjacency_text(adjacency, node_col, links_col).select("line").write.text(path)
