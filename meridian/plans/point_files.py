"""K-means over text files, by path: cluster once, then go on from the models that the last call saved.

Points are files of one vector per line. The model after step i is saved in the
output folder as ``out/step_<i>`` (i from 0), the final one as ``out/kmeans_out``:
one centroid per line, each value followed by a tab. A later call needs only the
points and that folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.operators import clustering as km
from meridian.plans.points import DIM, ITERATIONS, text_points
from meridian.sources import vectors as vio
from meridian.sources.lines import scan_lines


def file_points(spark: SparkSession, paths: str | list[str], output_dir: str, dim: int) -> DataFrame:
    """Valid points of the files, parsed once; each call keeps its own table and quarantine in the output folder."""
    lines = scan_lines(spark, paths).select(F.col("file_path").alias("file_name"), F.col("place").alias("line_no"), F.col("value").alias("line"))
    return text_points(lines, session.join(output_dir, f"input-{uuid.uuid4().hex[:8]}"), dim)


def load_model(spark: SparkSession, path: str, dim: int) -> km.Model | None:
    """The model saved at ``path``, or None if a line is no vector of ``dim`` numbers or there is no line."""
    lines = vio.read_centroids(spark, path, dim)
    rows = lines.orderBy("file_name", "cluster_id").collect()  # k rows
    if not rows or not all(r["valid"] for r in rows):
        return None
    return km.Model(list(range(len(rows))), [list(r["centroid"]) for r in rows])


def last_saved(spark: SparkSession, output_dir: str, dim: int) -> tuple[int, km.Model] | None:
    """Number and model of the highest complete step in the output folder.

    A step is complete when its write was committed, or when it is a plain
    file, and all its lines are vectors. Later, incomplete steps are ignored.
    """
    folder = session.join(output_dir, "out")
    steps = sorted((int(m[1]) for m in map(re.compile(r"step_([0-9]+)").fullmatch, session.list_names(spark, folder)) if m), reverse=True)
    for i in steps:
        path = session.join(folder, f"step_{i}")
        if session.list_names(spark, path) != [f"step_{i}"] and not session.is_complete(spark, path):
            continue
        model = load_model(spark, path, dim)
        if model is not None:
            return i, model
    return None


def _run(points: DataFrame, model: km.Model, first: int, iterations: int, output_dir: str, dim: int) -> DataFrame:
    spark = points.sparkSession

    def save(name: str, model: km.Model) -> None:
        path = session.join(output_dir, "out", name)
        session.set_aside(spark, path)
        vio.write_model(km.model_frame(spark, model), path)

    if iterations:
        model = km.kmeans(points, model, iterations, dim, on_step=lambda i, m: save(f"step_{first + i - 1}", m))
    else:
        model = km.with_sizes(points, model, dim)
    save("kmeans_out", model)
    return km.model_frame(spark, model)


def cluster_files(spark: SparkSession, points_paths: str | list[str], model_path: str, output_dir: str,
                  iterations: int = ITERATIONS, dim: int = DIM) -> DataFrame:
    """Cluster the points of text files from the model in ``model_path``; gives ``cluster_id, centroid, n``."""
    model = load_model(spark, model_path, dim)
    if model is None:
        raise ValueError(f"{model_path} holds no model of {dim} dimensions")
    return _run(file_points(spark, points_paths, output_dir, dim), model, 0, iterations, output_dir, dim)


def continue_files(spark: SparkSession, points_paths: str | list[str], output_dir: str, iterations: int = ITERATIONS,
                   dim: int = DIM) -> DataFrame:
    """Run ``iterations`` more steps from the last complete model in ``output_dir``.

    Steps beyond it that a stop left incomplete are replaced: the old files are
    renamed, not deleted.
    """
    saved = last_saved(spark, output_dir, dim)
    if saved is None:
        raise ValueError(f"{output_dir} holds no complete saved model")
    step, model = saved
    return _run(file_points(spark, points_paths, output_dir, dim), model, step + 1, iterations, output_dir, dim)
