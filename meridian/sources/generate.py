"""Seeded stand-in data: vectors uniform on ``[0, high)^dim``.

Each value is a function of (salt, seed, row id, dimension) only: 53 bits of
``xxhash64`` scaled to ``[0, 1)``. The same ids give the same values however
the data is partitioned, different seeds give different values, and points
and centroids use different salts so they are independent. Generation is a
narrow projection over the id column: it scales with the ids and never
touches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_SALT = "points"
CENTROID_SALT = "centroids"


def uniform(salt: str, seed: int, row_id: Column, j: Column) -> Column:
    """A double uniform on [0, 1) determined by salt, seed, row id and index."""
    h = F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), row_id.cast("bigint"), j.cast("int"))
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def random_array(salt: str, seed: int, row_id: Column, dim: int, high: float) -> Column:
    """``dim`` independent uniform values on [0, high)."""
    if dim < 1:
        raise ValueError("dim must be >= 1")
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda j: uniform(salt, seed, row_id, j) * F.lit(high))


def random_vectors(ids: DataFrame, dim: int, high: float = 10.0, seed: int = 0, id_col: str = "point_id") -> DataFrame:
    """``<id_col>, features``: one random point per id."""
    return ids.select(F.col(id_col), random_array(POINT_SALT, seed, F.col(id_col), dim, high).alias("features"))


def random_centroids(ids: DataFrame, dim: int, high: float = 10.0, seed: int = 0,
                     id_col: str = "cluster_id") -> DataFrame:
    """``cluster_id, centroid``: starting centroids drawn from the box, not from data."""
    return ids.select(
        F.col(id_col).cast("int").alias("cluster_id"),
        random_array(CENTROID_SALT, seed, F.col(id_col), dim, high).alias("centroid"),
    )


def range_ids(spark: SparkSession, n: int, id_col: str = "point_id") -> DataFrame:
    """Ids 0..n-1 as a distributed range."""
    return spark.range(n).select(F.col("id").alias(id_col))
