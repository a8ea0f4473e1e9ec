"""Dense-vector text: one vector per line, values separated by spaces or tabs.

Point files hold ``dim`` space-separated numbers per line; model files (saved
centroids and means) end every value with a tab. A line is valid when it has
exactly ``dim`` tokens, each a decimal number with a finite value; ``NaN``,
``Infinity`` and commas are invalid. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.text import decimal_tokens, tokens, vector_tokens_valid
from meridian.functions.vectors import vector_text
from meridian.operators.ranking import with_positions
from meridian.sources.lines import read_lines, write_lines


def parse_vector_lines(lines: DataFrame, dim: int, line_col: str = "line") -> DataFrame:
    """``file_name, line_no, features, valid`` for every non-blank line."""
    if dim < 1:
        raise ValueError("dim must be >= 1")
    toks = lines.select("file_name", "line_no", tokens(line_col).alias("toks")).where(F.size("toks") > 0)
    valid = vector_tokens_valid(F.col("toks"), dim)
    return toks.select(
        "file_name", "line_no", F.when(valid, decimal_tokens(F.col("toks"))).alias("features"), valid.alias("valid")
    )


def read_vectors(spark: SparkSession, paths: str | Iterable[str], dim: int) -> DataFrame:
    """Read point text files into ``file_name, line_no, features, valid``."""
    lines = read_lines(spark, paths).select(F.col("file_path").alias("file_name"), "line_no", "value")
    return parse_vector_lines(lines, dim, "value")


def parse_centroid_lines(lines: DataFrame, dim: int, line_col: str = "line") -> DataFrame:
    """Models from text: ``file_name, cluster_id, centroid, valid``.

    Each file is one model; blank lines are skipped before numbering, and
    ``cluster_id`` is the 0-based position of a line in its file. The window
    is per file, and a model file holds k lines.
    """
    parsed = parse_vector_lines(lines, dim, line_col)
    per_file = Window.partitionBy("file_name").orderBy("line_no")
    return parsed.select(
        "file_name",
        (F.row_number().over(per_file) - 1).cast("int").alias("cluster_id"),
        F.col("features").alias("centroid"),
        "valid",
    )


def read_centroids(spark: SparkSession, paths: str | Iterable[str], dim: int) -> DataFrame:
    """Read saved models from text files (see ``parse_centroid_lines``)."""
    lines = read_lines(spark, paths).select(F.col("file_path").alias("file_name"), "line_no", "value")
    return parse_centroid_lines(lines, dim, "value")


def shard_points(points: DataFrame, num_files: int, id_col: str = "point_id", col: str = "features") -> DataFrame:
    """Cut points, in ``id_col`` order, into ``num_files`` contiguous shards.

    The first ``n mod num_files`` shards get one row more. Gives ``shard,
    line_no, line`` with values in Java's double form, single spaces. Fails
    when there are fewer points than files.
    """
    if num_files < 1:
        raise ValueError("num_files must be >= 1")
    n = points.count()
    if n < num_files:
        raise ValueError(f"{n} points cannot fill {num_files} files")
    q, r = divmod(n, num_files)
    ordered = with_positions(points.select(id_col, col).orderBy(id_col))
    p = F.col("p")
    big = F.lit(r * (q + 1))
    shard = F.when(p < big, F.floor(p / F.lit(q + 1))).otherwise(F.lit(r) + F.floor((p - big) / F.lit(max(q, 1))))
    start = F.when(F.col("shard") < r, F.col("shard") * (q + 1)).otherwise(big + (F.col("shard") - r) * q)
    return (
        ordered.select((F.col("position") - 1).alias("p"), vector_text(col, " ").alias("line"))
        .select(shard.cast("int").alias("shard"), "p", "line")
        .select("shard", (p - start + 1).cast("bigint").alias("line_no"), "line")
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write ``shard, line_no, line`` as one text file per shard (``shard=<i>/``)."""
    (
        shards.repartition("shard")
        .sortWithinPartitions("shard", "line_no")
        .select("shard", "line")
        .write.partitionBy("shard")
        .text(path)
    )


def model_lines(model: DataFrame, id_col: str = "cluster_id", col: str = "centroid") -> DataFrame:
    """One line per centroid, every value followed by a tab, no ids."""
    return model.select(id_col, vector_text(col, "\t", "\t").alias("line"))


def write_model(model: DataFrame, path: str, id_col: str = "cluster_id", col: str = "centroid") -> None:
    """Write a k-row model as one text file in ``id_col`` order."""
    write_lines(model_lines(model, id_col, col), "line", path, [id_col])


def write_mean(mean: DataFrame, path: str, col: str = "mean") -> None:
    """Write a mean vector as one tab-terminated line, without the count."""
    write_lines(mean.select(F.lit(0).alias("k"), vector_text(col, "\t", "\t").alias("line")), "line", path, ["k"])
