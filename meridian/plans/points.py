"""Jobs over point tables, vector text files and saved k-means models.

Inputs are a points table (``point_id, features, batch``), vector text lines
(``file_name, line_no, line``), saved model lines (same shape; the starting
model is ``centroids/centroid_file``, the model saved after step i is
``out/step_<i>``) and keyed partial vectors (``key, worker, features,
sent_at``). Points are usable when their vector has exactly ``dim`` finite,
non-null values; the others are left out (``check_dimension`` lists them).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.operators import clustering as km
from meridian.operators import vectors as vec
from meridian.sources import generate as gen
from meridian.sources import vectors as vio
from meridian.sources.lines import read_lines

DIM = 20
ITERATIONS = 5
START_FILE = "centroids/centroid_file"
STEP_FILE = r"(^|/)out/step_([0-9]+)$"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(session.table(data_dir, name))


def valid_points(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return vec.valid_vectors(_read(spark, data_dir, "points"), dim)


def starting_model(model_lines: DataFrame, dim: int = DIM, file_name: str = START_FILE) -> km.Model:
    """The model in ``file_name``; every line must be a valid vector."""
    parsed = vio.parse_centroid_lines(model_lines.where(F.col("file_name") == file_name), dim)
    bad = parsed.where(~F.col("valid")).limit(1).collect()
    if bad:
        raise ValueError(f"line {bad[0]['cluster_id'] + 1} of {file_name} is not a vector of {dim} numbers")
    model = km.collect_model(parsed)
    if model.k == 0:
        raise ValueError(f"no centroids in {file_name}")
    return model


def latest_complete_step(model_lines: DataFrame, dim: int = DIM) -> tuple[int, str] | None:
    """``(i, file_name)`` of the saved ``out/step_<i>`` with the largest i whose lines are all valid."""
    steps = model_lines.where(F.col("file_name").rlike(STEP_FILE))
    per_file = (
        vio.parse_vector_lines(steps, dim)
        .groupBy("file_name")
        .agg(F.bool_and("valid").alias("complete"))
        .where("complete")
        .select("file_name", F.regexp_extract("file_name", STEP_FILE, 2).cast("int").alias("i"))
        .orderBy(F.desc("i"))
        .limit(1)
        .collect()
    )
    return (per_file[0]["i"], per_file[0]["file_name"]) if per_file else None


def save_model_step(folder: str, spark: SparkSession) -> Callable[[int, km.Model], None]:
    """An ``on_step`` callback that writes the model after step i as ``out/step_<i-1>``."""

    def save(i: int, model: km.Model) -> None:
        vio.write_model(km.model_frame(spark, model), session.join(folder, "out", f"step_{i - 1}"))

    return save


def _model_df(spark: SparkSession, model: km.Model) -> DataFrame:
    return km.model_frame(spark, model)


# Point-table jobs -------------------------------------------------------------------------


def check_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows with unusable vectors and why."""
    return vec.check_dimension(_read(spark, data_dir, "points"), DIM)


def mean_vector_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean of all valid points."""
    return vec.mean_vector(valid_points(spark, data_dir), DIM)


def batch_vector_sums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sums and counts of valid points per load batch."""
    return vec.sum_vectors_by_key(valid_points(spark, data_dir), ["batch"], dim=DIM)


def assign_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest starting centroid and distance."""
    model = starting_model(_read(spark, data_dir, "centroid_files"))
    return km.assign_clusters(valid_points(spark, data_dir).select("point_id", "features"), model).select(
        "point_id", "cluster_id", "distance"
    )


def cluster_sums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per starting-model cluster with points: coordinate sums, size and cost of its valid points."""
    model = starting_model(_read(spark, data_dir, "centroid_files"))
    return km.cluster_stats(valid_points(spark, data_dir), model, DIM)


def kmeans_step_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd step from the starting model."""
    model = starting_model(_read(spark, data_dir, "centroid_files"))
    return _model_df(spark, km.kmeans_step(valid_points(spark, data_dir), model, DIM))


def table_kmeans(spark: SparkSession, data_dir: str, folder: str, iterations: int = ITERATIONS) -> km.Model:
    model = starting_model(_read(spark, data_dir, "centroid_files"))
    return km.kmeans(valid_points(spark, data_dir), model, iterations, DIM, on_step=save_model_step(folder, spark))


def kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means from the saved starting model, 5 steps, the model saved after each."""
    folder = session.run_folder(spark, "kmeans")
    return _model_df(spark, table_kmeans(spark, data_dir, folder))


def kmeans_assignments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point's label under the final model, written as a table."""
    folder = session.run_folder(spark, "kmeans")
    model = table_kmeans(spark, data_dir, folder)
    labels = km.assign_clusters(valid_points(spark, data_dir).select("point_id", "features"), model).select(
        "point_id", "cluster_id", "distance"
    )
    labels.write.parquet(session.join(folder, "labels"))
    return spark.read.parquet(session.join(folder, "labels"))


def kmeans_cost_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and cluster count of the start and of the model after every step."""
    points = valid_points(spark, data_dir)
    model = starting_model(_read(spark, data_dir, "centroid_files"))
    ks = [model.k]
    costs: list[float] = []

    def record(i: int, m: km.Model) -> None:
        costs.append(m.cost)
        ks.append(m.k)

    final = km.kmeans(points, model, ITERATIONS, DIM, on_step=record)
    costs.append(km.model_cost(points, final) if final.k else 0.0)
    rows = [(i, ks[i], costs[i]) for i in range(len(ks))]
    return spark.createDataFrame(rows, "step INT, k INT, cost DOUBLE")


def kmeans_choose_k_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters left and cost after 5 steps from the first k centroids of the starting model, for every k."""
    start = starting_model(_read(spark, data_dir, "centroid_files"))
    starts = [km.Model(start.ids[:k], start.centroids[:k]) for k in range(1, start.k + 1)]
    models = km.kmeans_each(valid_points(spark, data_dir), starts, ITERATIONS, DIM)
    return spark.createDataFrame([(k, m.k, m.cost) for k, m in enumerate(models, 1)], "k INT, clusters INT, cost DOUBLE")


def kmeans_random_init_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means from 10 centroids drawn uniformly from [0, 10)^20, seed 0."""
    start = gen.random_centroids(gen.range_ids(spark, 10, "cluster_id"), DIM, 10.0, 0)
    model = km.collect_model(start)
    return _model_df(spark, km.kmeans(valid_points(spark, data_dir), model, ITERATIONS, DIM))


def score_saved_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label valid points with the latest complete saved model."""
    lines = _read(spark, data_dir, "centroid_files")
    latest = latest_complete_step(lines)
    if latest is None:
        raise ValueError("no complete saved model")
    model = starting_model(lines, DIM, latest[1])
    return km.assign_clusters(valid_points(spark, data_dir).select("point_id", "features"), model).select(
        "point_id", "cluster_id", "distance"
    )


def write_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points written as 8 text shards in point_id order."""
    folder = session.run_folder(spark, "write_vectors")
    shards = vio.shard_points(valid_points(spark, data_dir), 8)
    shards.write.parquet(session.join(folder, "lines"))
    shards = spark.read.parquet(session.join(folder, "lines"))
    vio.write_shards(shards, session.join(folder, "data"))
    return shards


def random_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seeded random point in [0, 10)^20 per point id."""
    return gen.random_vectors(_read(spark, data_dir, "points").select("point_id"), DIM, 10.0, 0)


def random_centroids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seeded random centroid per line of the starting model file."""
    ids = (
        _read(spark, data_dir, "centroid_files")
        .where(F.col("file_name") == START_FILE)
        .select((F.col("line_no") - 1).alias("cluster_id"))
    )
    if ids.isEmpty():
        raise ValueError("the starting model has no lines: k = 0")
    return gen.random_centroids(ids, DIM, 10.0, 0)


def union_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed vectors and points gathered into one keyed table, tagged by source."""
    keyed = _read(spark, data_dir, "keyed_vectors").select("key", "features", F.lit("keyed_vectors").alias("source"))
    points = (
        _read(spark, data_dir, "points")
        .where(F.col("features").isNotNull())
        .select(F.col("point_id").alias("key"), "features", F.lit("points").alias("source"))
    )
    return vec.union_vectors(keyed, points)


def sum_vectors_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sums and counts of the keyed vectors per key."""
    return vec.sum_vectors_by_key(_read(spark, data_dir, "keyed_vectors"), ["key"])


# Embedding jobs -----------------------------------------------------------------------------

EMBEDDING_DIM = 64


def valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _read(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features"), "label"
    )
    return vec.valid_vectors(e, EMBEDDING_DIM)


def embedding_label_sums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sums and counts of valid embeddings per label."""
    return vec.sum_vectors_by_key(valid_embeddings(spark, data_dir), ["label"], dim=EMBEDDING_DIM)


def embedding_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean of valid embeddings."""
    return vec.mean_vector(valid_embeddings(spark, data_dir), EMBEDDING_DIM)


def embedding_kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means on embeddings from the valid rows with vec_id < 10, 5 steps."""
    points = valid_embeddings(spark, data_dir)
    start = points.where(F.col("vec_id") < 10).select(F.col("vec_id").alias("cluster_id"), F.col("features").alias("centroid"))
    model = km.collect_model(start)
    model = km.Model(list(range(model.k)), model.centroids)
    return _model_df(spark, km.kmeans(points, model, ITERATIONS, EMBEDDING_DIM))


# Text-file jobs ----------------------------------------------------------------------------


def read_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point text lines parsed into vectors, bad lines flagged."""
    return vio.parse_vector_lines(_read(spark, data_dir, "vector_lines"), DIM)


def write_centroids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model of a k-means run on the point table, written as saved-model text and read back.

    The model is written as one file in the format the jobs save after every
    step (one centroid per line in cluster order, each value in Java's double
    form followed by a tab); its lines come back as ``line_no, line``.
    """
    folder = session.run_folder(spark, "write_centroids")
    model = table_kmeans(spark, data_dir, folder)
    path = session.join(folder, "out", "kmeans_out")
    vio.write_model(_model_df(spark, model), path)
    return read_lines(spark, path).select("line_no", F.col("value").alias("line"))


def read_centroids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model lines parsed, centroids numbered by line within each file."""
    return vio.parse_centroid_lines(_read(spark, data_dir, "centroid_files"), DIM)


def vector_file_profile(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Per file: all lines, blank, invalid and valid lines."""
    parsed = vio.parse_vector_lines(lines, dim)
    counts = parsed.groupBy("file_name").agg(
        F.sum(F.col("valid").cast("bigint")).alias("valid"), F.sum((~F.col("valid")).cast("bigint")).alias("invalid")
    )
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return totals.join(counts, "file_name", "left").select(
        "file_name",
        "lines",
        (F.col("lines") - F.coalesce("valid", F.lit(0)) - F.coalesce("invalid", F.lit(0))).alias("blank"),
        F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
    )


def vector_file_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard balance and dirt of the point text files."""
    return vector_file_profile(_read(spark, data_dir, "vector_lines"))


def text_points(lines: DataFrame, folder: str, dim: int = DIM) -> DataFrame:
    """Valid points of vector text; invalid lines go to ``<folder>/quarantine``.

    The text is tokenised once: every parsed line is written to
    ``<folder>/parsed``, partitioned by validity, and both the quarantine and
    the points are read back from that table (the points as a pruned scan of
    the valid partition). Iterative jobs then rebuild lost cached points from
    Parquet rather than from the text.
    """
    spark = lines.sparkSession
    parsed_path = session.join(folder, "parsed")
    parsed = vio.parse_vector_lines(lines, dim)
    parsed.write.partitionBy("valid").parquet(parsed_path)
    # The schema keeps ``valid`` boolean (folder values would be read as text).
    parsed = spark.read.schema(parsed.schema).parquet(parsed_path)
    parsed.where(~F.col("valid")).select("file_name", "line_no").write.parquet(session.join(folder, "quarantine"))
    return parsed.where(F.col("valid")).select("file_name", "line_no", "features")


def kmeans_text_job(vector_lines: DataFrame, model_lines: DataFrame, folder: str, iterations: int = ITERATIONS,
                    dim: int = DIM) -> DataFrame:
    """Cluster vector text from the starting model file, saving every step.

    Writes ``<folder>/quarantine``, ``<folder>/out/step_<i>`` after every step
    (i from 0) and ``<folder>/out/kmeans_out``. Returns the final model.
    """
    spark = vector_lines.sparkSession
    points = text_points(vector_lines, folder, dim)
    model = km.kmeans(points, starting_model(model_lines, dim), iterations, dim, on_step=save_model_step(folder, spark))
    final = _model_df(spark, model)
    vio.write_model(final, session.join(folder, "out", "kmeans_out"))
    return final


def kmeans_resume_job(vector_lines: DataFrame, model_lines: DataFrame, folder: str, iterations: int = ITERATIONS,
                      dim: int = DIM) -> DataFrame:
    """Finish a k-means run from its last complete saved model.

    Saved models ``out/step_<i>`` are complete when every line is a valid
    vector; the run resumes after the largest such i, rewriting later
    (incomplete) steps into ``folder``. Without a complete step it starts from
    the starting model file.
    """
    spark = vector_lines.sparkSession
    points = text_points(vector_lines, folder, dim)
    latest = latest_complete_step(model_lines, dim)
    if latest is None:
        done, model = 0, starting_model(model_lines, dim)
    else:
        done, model = latest[0] + 1, starting_model(model_lines, dim, latest[1])
    save = save_model_step(folder, spark)
    left = max(iterations - done, 0)
    model = km.kmeans(points, model, left, dim, on_step=lambda i, m: save(i + done, m)) if left else km.with_sizes(points, model, dim)
    final = _model_df(spark, model)
    vio.write_model(final, session.join(folder, "out", "kmeans_out"))
    return final


def mean_text_job(vector_lines: DataFrame, folder: str, dim: int = DIM) -> DataFrame:
    """Average vector text, quarantining bad lines; writes ``<folder>/out/mean_out``."""
    mean = vec.mean_vector(text_points(vector_lines, folder, dim), dim)
    mean.write.parquet(session.join(folder, "mean"))
    mean = vector_lines.sparkSession.read.parquet(session.join(folder, "mean"))
    vio.write_mean(mean, session.join(folder, "out", "mean_out"))
    return mean


def kmeans_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means over the point text files from the saved starting model file."""
    folder = session.run_folder(spark, "kmeans_job")
    return kmeans_text_job(_read(spark, data_dir, "vector_lines"), _read(spark, data_dir, "centroid_files"), folder)


def kmeans_resume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the interrupted k-means run recorded in the saved model files."""
    folder = session.run_folder(spark, "kmeans_resume")
    return kmeans_resume_job(_read(spark, data_dir, "vector_lines"), _read(spark, data_dir, "centroid_files"), folder)


def mean_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the point text files."""
    folder = session.run_folder(spark, "mean_job")
    return mean_text_job(_read(spark, data_dir, "vector_lines"), folder)


# Generated-data jobs ---------------------------------------------------------------------


def generated_kmeans_job(ids: DataFrame, folder: str, k: int = 3, dim: int = 3, num_files: int = 2,
                         iterations: int = ITERATIONS, seed: int = 0) -> DataFrame:
    """Generate points and starting centroids, write them, cluster the written files.

    Points are uniform on [0, 10)^dim, one per id; centroids are drawn from
    the same box. Writes ``data/`` (num_files shards), ``centroids/`` (the
    starting model), ``out/step_<i>`` and ``out/kmeans_out``.
    """
    spark = ids.sparkSession
    if k < 1:
        raise ValueError("k must be >= 1")
    points = gen.random_vectors(ids, dim, 10.0, seed)
    vio.write_shards(vio.shard_points(points, num_files), session.join(folder, "data"))
    start = gen.random_centroids(gen.range_ids(spark, k, "cluster_id"), dim, 10.0, seed)
    vio.write_model(start, session.join(folder, "centroids"))
    written = vio.read_vectors(spark, session.join(folder, "data"), dim).select("features")
    model = km.collect_model(vio.read_centroids(spark, session.join(folder, "centroids"), dim))
    model = km.kmeans(written, model, iterations, dim, on_step=save_model_step(folder, spark))
    final = _model_df(spark, model)
    vio.write_model(final, session.join(folder, "out", "kmeans_out"))
    return final


def generated_mean_job(ids: DataFrame, folder: str, dim: int = 3, num_files: int = 2, seed: int = 0) -> DataFrame:
    """Generate points on [0, 100)^dim, write them as shards, average the written files."""
    spark = ids.sparkSession
    points = gen.random_vectors(ids, dim, 100.0, seed)
    vio.write_shards(vio.shard_points(points, num_files), session.join(folder, "data"))
    written = vio.read_vectors(spark, session.join(folder, "data"), dim).where("valid")
    mean = vec.mean_vector(written, dim)
    mean.write.parquet(session.join(folder, "mean"))
    mean = spark.read.parquet(session.join(folder, "mean"))
    vio.write_mean(mean, session.join(folder, "out", "mean_out"))
    return mean


def kmeans_generated_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated-data k-means job, one stand-in point per point id."""
    folder = session.run_folder(spark, "kmeans_generated_job")
    return generated_kmeans_job(_read(spark, data_dir, "points").select("point_id"), folder)


def mean_generated_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated-data mean job, one stand-in point per point id."""
    folder = session.run_folder(spark, "mean_generated_job")
    return generated_mean_job(_read(spark, data_dir, "points").select("point_id"), folder)
