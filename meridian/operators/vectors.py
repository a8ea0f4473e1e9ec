"""Vector tables: validity checks, element-wise sums and means, gathering.

Element-wise aggregation uses one ``sum``/``avg`` per dimension inside a single
hash aggregation (``vector[i]`` for i < dim), so the work stays in generated
JVM code with map-side partial aggregation: nothing is exploded, and a key that
holds a third of all rows costs one partial row per task, not a hot group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.vectors import invalid_reason


def check_dimension(df: DataFrame, dim: int, col: str = "features", id_col: str = "point_id") -> DataFrame:
    """Rows whose vector is unusable: ``<id_col>, reason`` (see ``invalid_reason``)."""
    if dim < 1:
        raise ValueError("dim must be >= 1")
    return df.select(id_col, invalid_reason(col, dim).alias("reason")).where(F.col("reason").isNotNull())


def require_valid(df: DataFrame, dim: int, col: str = "features", id_col: str = "point_id") -> None:
    """Strict mode: fail naming the first invalid row found, if any."""
    bad = check_dimension(df, dim, col, id_col).limit(1).collect()
    if bad:
        raise ValueError(f"row {id_col}={bad[0][id_col]} has an unusable vector: {bad[0]['reason']}")


def valid_vectors(df: DataFrame, dim: int, col: str = "features") -> DataFrame:
    """Keep rows whose vector has ``dim`` finite, non-null elements."""
    if dim < 1:
        raise ValueError("dim must be >= 1")
    return df.where(invalid_reason(col, dim).isNull())


def _element(col: str, i: int) -> Column:
    return F.try_element_at(F.col(col), F.lit(i + 1))


def vector_length(df: DataFrame, col: str = "features") -> int:
    """The longest vector in a table (a scalar for the Spark driver); 0 when empty."""
    return df.agg(F.max(F.size(col))).first()[0] or 0


def sum_vectors_by_key(df: DataFrame, keys: list[str], col: str = "features", dim: int | None = None) -> DataFrame:
    """``<keys>, vector_sum, n``: element-wise sums and row counts per key.

    Every row counts, repeats included. All vectors of one key must have the
    same length, otherwise the job fails; different keys may differ. With no keys this is the global sum.
    """
    if dim is None:
        dim = vector_length(df, col)
    sums = [F.sum(_element(col, i)).alias(f"_s{i}") for i in range(dim)]
    agg = df.groupBy(*keys).agg(
        *sums,
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(col)).alias("_lo"),
        F.max(F.size(col)).alias("_hi"),
    )
    vector = F.array(*[F.col(f"_s{i}").cast("double") for i in range(dim)])
    key_text = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("all rows")
    checked = F.when(
        F.col("_lo") != F.col("_hi"),
        F.raise_error(F.concat(F.lit("vectors of different lengths under key "), key_text)),
    ).otherwise(F.slice(vector, F.lit(1), F.greatest(F.col("_hi"), F.lit(0))))
    return agg.select(*keys, checked.cast("array<double>").alias("vector_sum"), F.col("n").cast("bigint").alias("n"))


def mean_vector(df: DataFrame, dim: int, col: str = "features") -> DataFrame:
    """One row ``mean, n``: the per-dimension average, each row weighing the same.

    Empty when the table has no rows. Rows should be valid vectors of ``dim``.
    """
    agg = df.agg(*[F.avg(_element(col, i)).alias(f"_m{i}") for i in range(dim)], F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("n") > 0).select(
        F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("mean"), F.col("n").cast("bigint").alias("n")
    )


def mean_by_key(df: DataFrame, keys: list[str], dim: int, col: str = "features") -> DataFrame:
    """``<keys>, mean, n``: per-key per-dimension averages."""
    agg = df.groupBy(*keys).agg(
        *[F.avg(_element(col, i)).alias(f"_m{i}") for i in range(dim)], F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        *keys, F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("mean"), F.col("n").cast("bigint").alias("n")
    )


def union_vectors(*tables: DataFrame) -> DataFrame:
    """Concatenate keyed vector tables (same columns) without merging anything."""
    if not tables:
        raise ValueError("union_vectors needs at least one table")
    return reduce(DataFrame.unionByName, tables)
