"""Lloyd's k-means on ``ARRAY<DOUBLE>`` vectors.

The model is k centroids, held by the Spark driver and sent to every task.
Points are labelled in Arrow batches with NumPy, without a shuffle: a slice of
points is compared with a block of centroids at a time and the nearest so far is
kept, the lowest cluster id on ties. Memory depends on the sizes of slice and
block, not on k.

A step labels the points and sums them per cluster within each task, so at most
k rows per task are shuffled, however uneven the clusters. Clusters that receive
no point are dropped for good and the rest are renumbered 0.. in their old order.
The same sums give the cost (sum of squared distances) of the model the step
started from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values compared at once: points in a slice x centroids in a block x dimensions.
SLICE_VALUES = 1_000_000


@dataclass
class Model:
    """A k-means model held by the Spark driver: centroids in cluster_id order."""

    ids: list[int]
    centroids: list[list[float]]
    sizes: list[int | None] = field(default_factory=list)
    cost: float | None = None  # cost of the previous model over the points

    @property
    def k(self) -> int:
        return len(self.ids)


def collect_model(centroids: DataFrame, id_col: str = "cluster_id", col: str = "centroid") -> Model:
    """Bring a k-row centroid table to the Spark driver, in ``id_col`` order."""
    rows = centroids.select(id_col, col).orderBy(id_col).collect()
    return Model([int(r[0]) for r in rows], [list(map(float, r[1])) for r in rows])


def model_frame(spark: SparkSession, model: Model) -> DataFrame:
    """The model as ``cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT``."""
    sizes = model.sizes or [None] * model.k
    rows = [(i, c, n) for i, c, n in zip(model.ids, model.centroids, sizes)]
    return spark.createDataFrame(rows, "cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each point's nearest centroid; the lowest index on ties."""
    best, least = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    dim = max(1, points.shape[1])
    block = max(1, min(len(centroids), SLICE_VALUES // (64 * dim)))
    rows = max(1, SLICE_VALUES // (block * dim))
    for a in range(0, len(points), rows):
        part = points[a : a + rows]
        for b in range(0, len(centroids), block):
            apart = part[:, None, :] - centroids[None, b : b + block, :]
            distance = np.einsum("pcd,pcd->pc", apart, apart)
            at = distance.argmin(axis=1)
            found = distance[np.arange(len(part)), at]
            closer = found < least[a : a + rows]
            best[a : a + rows][closer] = at[closer] + b
            least[a : a + rows][closer] = found[closer]
    return best, least


def _vectors(column: pa.ListArray, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _arrays(model: Model) -> tuple[np.ndarray, np.ndarray]:
    if model.k == 0:
        raise ValueError("the model has no centroids")
    return np.array(model.ids, np.int32), np.array(model.centroids, float)


def assign_clusters(points: DataFrame, model: Model, col: str = "features") -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (Euclidean) of each point's nearest centroid."""
    ids, centroids = _arrays(model)
    place = points.columns.index(col)
    schema = T.StructType([*points.schema, T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, squared = nearest(_vectors(batch.column(place), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids[at]), pa.array(np.sqrt(squared))], names=schema.names)

    return points.mapInArrow(label, schema)


def cluster_stats(points: DataFrame, model: Model, dim: int, col: str = "features") -> DataFrame:
    """Per non-empty cluster: ``cluster_id, vector_sum, n, cost`` under ``model``."""
    ids, centroids = _arrays(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n, cost = np.zeros((len(ids), dim)), np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for batch in batches:
            vectors = _vectors(batch.column(0), dim)
            at, squared = nearest(vectors, centroids)
            for i in range(dim):
                sums[:, i] += np.bincount(at, vectors[:, i], len(ids))
            n += np.bincount(at, minlength=len(ids))
            cost += np.bincount(at, squared, len(ids))
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[full]), pa.array(list(sums[full]), pa.list_(pa.float64())), pa.array(n[full]), pa.array(cost[full])],
            names=["cluster_id", "vector_sum", "n", "cost"],
        )

    partial = points.select(col).mapInArrow(add_up, "cluster_id int, vector_sum array<double>, n long, cost double")
    return partial.groupBy("cluster_id").agg(
        F.array(*[F.sum(F.col("vector_sum")[i]) for i in range(dim)]).alias("vector_sum"), F.sum("n").alias("n"), F.sum("cost").alias("cost")
    )


def kmeans_step(points: DataFrame, model: Model, dim: int, col: str = "features") -> Model:
    """One Lloyd step: label, average, drop empty clusters, renumber 0.. in order.

    Only the at most k per-cluster rows come back to the Spark driver. The
    returned model's ``cost`` is the cost of the input model.
    """
    rows = sorted(cluster_stats(points, model, dim, col).collect(), key=lambda r: r["cluster_id"])
    centroids = [[s / r["n"] for s in r["vector_sum"]] for r in rows]
    cost = float(sum(r["cost"] for r in rows)) if rows else 0.0
    return Model(list(range(len(rows))), centroids, [int(r["n"]) for r in rows], cost)


def model_cost(points: DataFrame, model: Model, col: str = "features") -> float:
    """Sum over the points of the squared distance to the nearest centroid."""
    stats = cluster_stats(points, model, len(model.centroids[0]) if model.k else 0, col)
    return float(stats.agg(F.sum("cost")).first()[0] or 0.0)


def spread(points: DataFrame) -> DataFrame:
    """``points`` in at least as many partitions as the cluster has cores.

    A few large input files can give fewer partitions than cores, which
    would leave cores idle in every step; those inputs are dealt round-robin
    once. Inputs that are already split finer are left as they are.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        return points.repartition(cores)
    return points


def kmeans(points: DataFrame, model: Model, iterations: int, dim: int, col: str = "features",
           on_step: Callable[[int, Model], None] | None = None) -> Model:
    """Run ``iterations`` Lloyd steps from ``model``.

    The points are persisted once (their lineage is just the scan and the
    validity filter, so lost blocks are recomputed cheaply), spread over at
    least one partition per core so that every step uses the whole cluster. ``on_step(i,
    model)`` is called after step i, e.g. to save the model so that a stopped
    run can resume. Zero steps give the start with unknown sizes.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    cached = spread(points.select(col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for i in range(1, iterations + 1):
            if model.k == 0:
                break
            model = kmeans_step(cached, model, dim, col)
            if on_step is not None:
                on_step(i, model)
    finally:
        cached.unpersist()
    return model


def with_sizes(points: DataFrame, model: Model, dim: int, col: str = "features") -> Model:
    """``model`` with the number of points nearest to each centroid, 0 for those without."""
    sizes = {r["cluster_id"]: r["n"] for r in cluster_stats(points, model, dim, col).collect()} if model.k else {}
    return Model(model.ids, model.centroids, [int(sizes.get(i, 0)) for i in model.ids], model.cost)


def kmeans_each(points: DataFrame, models: list[Model], iterations: int, dim: int, col: str = "features") -> list[Model]:
    """K-means from several starting models at once; each result's ``cost`` is that of its own centroids.

    Every step labels the points under all models in one pass, so the points
    are read once a step and not once a model.
    """
    cached = spread(points.select(col)).persist(StorageLevel.MEMORY_AND_DISK)

    def step(models: list[Model]) -> list[dict]:
        arrays = [_arrays(m) if m.k else None for m in models]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((m.k, dim + 2)) for m in models]  # coordinate sums, size, cost
            for batch in batches:
                vectors = _vectors(batch.column(0), dim)
                for total, own in zip(totals, arrays):
                    if own is not None:
                        at, squared = nearest(vectors, own[1])
                        for i, weights in enumerate([*vectors.T, None, squared]):
                            total[:, i] += np.bincount(at, weights, len(total))
            rows = [(m, int(c), t[c]) for m, t in enumerate(totals) for c in np.flatnonzero(t[:, dim])]
            names = ["model", "cluster", "total"]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 3, kinds)], names=names)

        partial = cached.mapInArrow(add_up, "model int, cluster int, total array<double>")
        merged = partial.groupBy("model", "cluster").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(dim + 2)]).alias("total"))
        found = [{} for _ in models]
        for row in merged.collect():  # one row per centroid
            found[row["model"]][row["cluster"]] = row["total"]
        return found

    def moved(found: dict) -> Model:
        rows = [found[c] for c in sorted(found)]
        return Model(list(range(len(rows))), [[s / r[dim] for s in r[:dim]] for r in rows], [int(r[dim]) for r in rows])

    try:
        for _ in range(iterations):
            models = [moved(found) for found in step(models)]
        for model, found in zip(models, step(models)):
            model.cost = float(sum(r[dim + 1] for r in found.values()))
    finally:
        cached.unpersist()
    return models
