"""Vector validity, element-wise sums and means, k-means steps and text formats."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import clustering as km
from meridian.operators import vectors as vec
from meridian.sources import generate as gen
from meridian.sources import vectors as vio
from meridian.sources.lines import read_lines


def points_df(spark, vectors, ids=None):
    ids = ids or list(range(len(vectors)))
    return spark.createDataFrame(list(zip(ids, vectors)), "point_id BIGINT, features ARRAY<DOUBLE>")


def test_empty_cluster_is_dropped_and_ids_renumbered(spark):
    points = points_df(spark, [[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]])
    model = km.kmeans_step(points, km.Model([0, 1, 2], [[1.0, 1.0], [50.0, 50.0], [9.0, 1.0]]), 2)
    assert model.ids == [0, 1]
    assert model.centroids == [[0.0, 1.0], [10.0, 1.0]]
    assert model.sizes == [2, 2]


def test_distance_tie_goes_to_lowest_id(spark):
    points = points_df(spark, [[1.0, 0.0]])
    row = km.assign_clusters(points, km.Model([0, 1], [[0.0, 0.0], [2.0, 0.0]])).first()
    assert row["cluster_id"] == 0 and row["distance"] == 1.0


def test_kmeans_cost_and_k_never_rise(spark):
    pts = gen.random_vectors(gen.range_ids(spark, 300), 3, 10.0, 7)
    start = km.collect_model(gen.random_centroids(gen.range_ids(spark, 6, "cluster_id"), 3, 10.0, 7))
    costs, ks = [km.model_cost(pts, start)], [start.k]

    def record(i, m):
        ks.append(m.k)

    model = km.kmeans(pts, start, 6, 3, on_step=record)
    assert sum(model.sizes) == 300
    assert all(a >= b for a, b in zip(ks, ks[1:]))
    costs.append(km.model_cost(pts, model))
    assert costs[-1] <= costs[0]


def test_kmeans_with_one_cluster_is_the_mean(spark):
    pts = points_df(spark, [[0.0, 0.0], [0.0, 0.0], [0.0, 0.0], [4.0, 8.0]])
    model = km.kmeans(pts, km.Model([0], [[9.0, 9.0]]), 3, 2)
    mean = vec.mean_vector(pts, 2).first()
    assert model.centroids[0] == list(mean["mean"]) == [1.0, 2.0]


def test_zero_iterations_returns_the_start(spark):
    start = km.Model([0, 1], [[0.0], [1.0]])
    assert km.kmeans(points_df(spark, [[0.5]]), start, 0, 1) is start


def test_mean_weighs_points_not_files(spark):
    lines = spark.createDataFrame(
        [("data/a", 1, "0 0"), ("data/a", 2, "0 0"), ("data/a", 3, "0 0"), ("data/b", 1, "4 8")],
        "file_name STRING, line_no BIGINT, line STRING",
    )
    parsed = vio.parse_vector_lines(lines, 2).where("valid")
    row = vec.mean_vector(parsed, 2).first()
    assert list(row["mean"]) == [1.0, 2.0] and row["n"] == 4


def test_mean_of_nothing_is_empty(spark):
    assert vec.mean_vector(points_df(spark, []).where("false"), 2).count() == 0


def test_keyed_sum(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (0, [3.0, 4.0]), (1, [5.0, 6.0]), (1, [5.0, 6.0])],
                               "key BIGINT, features ARRAY<DOUBLE>")
    rows = {r["key"]: (list(r["vector_sum"]), r["n"]) for r in vec.sum_vectors_by_key(df, ["key"]).collect()}
    assert rows == {0: ([4.0, 6.0], 2), 1: ([10.0, 12.0], 2)}


def test_keyed_sum_rejects_mixed_lengths(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (0, [3.0])], "key BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(Exception, match="different lengths"):
        vec.sum_vectors_by_key(df, ["key"]).collect()


def test_vector_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "1.0\t2.0\t"), ("f", 2, "1.0"), ("f", 3, "1.0 NaN"), ("f", 4, "  "), ("f", 5, " 7 -0.5"),
         ("f", 6, "1.0E-4 4,25"), ("f", 7, "Infinity 1"), ("f", 8, "3.25  1e2")],
        "file_name STRING, line_no BIGINT, line STRING",
    )
    rows = {r["line_no"]: r for r in vio.parse_vector_lines(lines, 2).collect()}
    assert set(rows) == {1, 2, 3, 5, 6, 7, 8}
    assert list(rows[1]["features"]) == [1.0, 2.0]
    assert list(rows[5]["features"]) == [7.0, -0.5]
    assert list(rows[8]["features"]) == [3.25, 100.0]
    for i in (2, 3, 6, 7):
        assert rows[i]["valid"] is False and rows[i]["features"] is None


def test_check_dimension_reasons(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [1.0]), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [float("inf"), 1.0]), (6, [1.0, 2.0])],
        "point_id BIGINT, features ARRAY<DOUBLE>",
    )
    got = {r["point_id"]: r["reason"] for r in vec.check_dimension(df, 2).collect()}
    assert got == {1: "null", 2: "length", 3: "null_element", 4: "non_finite", 5: "non_finite"}
    with pytest.raises(ValueError, match="point_id=1"):
        vec.require_valid(df.where("point_id = 1"), 2)
    assert vec.valid_vectors(df, 2).count() == 1


def test_shard_sizes(spark):
    pts = points_df(spark, [[float(i)] for i in range(10)])
    shards = vio.shard_points(pts, 4).collect()
    sizes = {}
    for r in shards:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + 1
    assert sizes == {0: 3, 1: 3, 2: 2, 3: 2}
    first = sorted((r["shard"], r["line_no"], r["line"]) for r in shards)
    assert first[:4] == [(0, 1, "0.0"), (0, 2, "1.0"), (0, 3, "2.0"), (1, 1, "3.0")]
    with pytest.raises(ValueError):
        vio.shard_points(pts, 11)


def test_shards_round_trip_through_text(spark, scratch):
    pts = gen.random_vectors(gen.range_ids(spark, 57), 4, 10.0, 3)
    vio.write_shards(vio.shard_points(pts, 5), scratch + "/data")
    back = vio.read_vectors(spark, scratch + "/data", 4).where("valid").select("features")
    expected = sorted(tuple(r["features"]) for r in pts.collect())
    assert sorted(tuple(r["features"]) for r in back.collect()) == expected


def test_model_round_trip_and_format(spark, scratch):
    model = km.model_frame(spark, km.Model([0, 1], [[1.0, 1.0e-4], [2.5, 3.0]], [3, 4]))
    vio.write_model(model, scratch + "/m")
    text = [r["value"] for r in spark.read.text(scratch + "/m").collect()]
    assert text == ["1.0\t1.0E-4\t", "2.5\t3.0\t"]
    back = vio.read_centroids(spark, scratch + "/m", 2).orderBy("cluster_id").collect()
    assert [(r["cluster_id"], list(r["centroid"])) for r in back] == [(0, [1.0, 1.0e-4]), (1, [2.5, 3.0])]


def test_generators_are_seeded_and_partitioning_free(spark):
    ids = gen.range_ids(spark, 200)
    a = {r["point_id"]: list(r["features"]) for r in gen.random_vectors(ids.repartition(1), 5, 10.0, 0).collect()}
    b = {r["point_id"]: list(r["features"]) for r in gen.random_vectors(ids.repartition(9), 5, 10.0, 0).collect()}
    c = {r["point_id"]: list(r["features"]) for r in gen.random_vectors(ids, 5, 10.0, 1).collect()}
    assert a == b and a != c
    assert all(0.0 <= x < 10.0 for v in a.values() for x in v)
    cents = gen.random_centroids(gen.range_ids(spark, 3, "cluster_id"), 5, 10.0, 0).collect()
    assert [list(r["centroid"]) for r in cents] != [a[0], a[1], a[2]]


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    folder = scratch + "/text"
    contents = {
        "x.txt": [f"line {i}" + ("" if i % 7 else "   ") for i in range(3000)],
        "y.txt": ["", "\t", "only"],
    }
    import os

    os.makedirs(folder, exist_ok=True)
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["value"]
    for name, lines in contents.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}


def test_labelling_does_not_shuffle_points(spark):
    pts = points_df(spark, [[0.0, 1.0], [2.0, 3.0]])
    labelled = km.assign_clusters(pts, km.Model([0, 1], [[0.0, 0.0], [1.0, 1.0]]))
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_plans_without_a_global_sort(spark):
    from meridian.operators.ranking import top_ranks

    ranks = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") / 1000.0).alias("rank"))
    plan = top_ranks(ranks, 10).limit(10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_nearest_matches_a_plain_search_in_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(0, 4, (300, 3)).astype(float), rng.integers(0, 4, (70, 3)).astype(float)
    squared = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    for values in (300, 1_000_000):
        monkeypatch.setattr(km, "SLICE_VALUES", values)
        at, least = km.nearest(points, centroids)
        assert (at == squared.argmin(axis=1)).all() and (least == squared.min(axis=1)).all()


def test_sums_keep_each_keys_own_length(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [5.0]), (2, [6.0])], "key long, features array<double>")
    assert {r.key: list(r.vector_sum) for r in vec.sum_vectors_by_key(rows, ["key"]).collect()} == {1: [1.0, 2.0, 3.0], 2: [11.0]}


def test_points_in_few_partitions_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = points_df(spark, [[float(i), 0.0] for i in range(50)]).coalesce(1)
    assert km.spread(one).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores + 3)
    assert km.spread(many).rdd.getNumPartitions() == cores + 3


def test_saved_model_text_round_trips(spark, small_dir):
    from meridian.plans import points as plans

    lines = plans.write_centroids_query(spark, small_dir).orderBy("line_no").collect()
    model = plans.kmeans_query(spark, small_dir).orderBy("cluster_id").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(model) + 1))
    for r, m in zip(lines, model):
        assert r["line"].endswith("\t") and r["line"].count("\t") == len(m["centroid"])
        values = [float(x) for x in r["line"].split("\t")[:-1]]
        assert values == pytest.approx(list(m["centroid"]), rel=1e-12)
