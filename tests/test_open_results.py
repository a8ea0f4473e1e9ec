"""Jobs whose result is approximate or generated: checked by their error bounds and laws."""

from __future__ import annotations

import numpy as np
import pytest
from compare import duckdb_views
from pyspark.sql import functions as F

from meridian.plans import points, web
from meridian.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_views(small_dir)


def test_linking_hosts_within_five_percent(spark, small_dir, duck):
    got = {r["host"]: r["approx_sources"] for r in web.approx_linking_hosts_query(spark, small_dir).collect()}
    exact = dict(duck.sql("""
        WITH nodes AS (SELECT node_id AS node, lower(host) AS host FROM web_nodes),
        dedup AS (SELECT DISTINCT link_id, src, dst FROM web_links),
        links AS (SELECT src, dst FROM dedup WHERE dst IN (SELECT node FROM nodes) AND src IN (SELECT node FROM nodes))
        SELECT d.host, count(DISTINCT s.host)
        FROM links l JOIN nodes s ON s.node = l.src JOIN nodes d ON d.node = l.dst
        WHERE s.host IS NOT NULL AND d.host IS NOT NULL
        GROUP BY d.host""").fetchall())
    assert set(got) == set(exact)
    for host, n in exact.items():
        assert abs(got[host] - n) <= 0.05 * n + 1e-9, host


def _exact_pagerank(duck, damping=0.85) -> dict[int, float]:
    """The fixed point by a dense linear solve: (I - d M) r = (1 - d)/N, M holding links and dangling spread."""
    nodes = [r[0] for r in duck.sql(reference_sql("latest_adjacency")).fetchall()]
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    degree = np.zeros(n)
    kept = [(s, t) for s, _, t, _ in duck.sql(reference_sql("to_edges")).fetchall() if t in index]
    for s, _ in kept:
        degree[index[s]] += 1
    for s, t in kept:
        m[index[t], index[s]] += 1.0 / degree[index[s]]
    m[:, degree == 0] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1.0 - damping) / n))
    return dict(zip(nodes, r.tolist()))


def test_random_vectors_law(spark, small_dir):
    a = points.random_vectors_query(spark, small_dir)
    ids = spark.read.parquet(small_dir + "/points.parquet").select("point_id")
    assert a.count() == ids.count()
    assert a.join(ids, "point_id", "left_anti").count() == 0
    stats = a.select(F.explode("features").alias("x")).agg(F.min("x"), F.max("x"), F.avg("x"), F.count("x")).first()
    assert 0.0 <= stats[0] and stats[1] < 10.0 and abs(stats[2] - 5.0) < 0.5
    assert stats[3] == 20 * ids.count()
    again = {r["point_id"]: list(r["features"]) for r in points.random_vectors_query(spark, small_dir).repartition(3).collect()}
    assert again == {r["point_id"]: list(r["features"]) for r in a.collect()}


def test_random_centroids_law(spark, small_dir):
    rows = points.random_centroids_query(spark, small_dir).orderBy("cluster_id").collect()
    assert [r["cluster_id"] for r in rows] == list(range(10))
    assert all(len(r["centroid"]) == 20 and all(0.0 <= x < 10.0 for x in r["centroid"]) for r in rows)


def test_generated_kmeans_job_laws(spark, small_dir):
    rows = points.kmeans_generated_job_query(spark, small_dir).collect()
    n = spark.read.parquet(small_dir + "/points.parquet").count()
    assert 1 <= len(rows) <= 3 and sorted(r["cluster_id"] for r in rows) == list(range(len(rows)))
    assert sum(r["n"] for r in rows) == n
    assert all(len(r["centroid"]) == 3 and all(0.0 <= x < 10.0 for x in r["centroid"]) for r in rows)


def test_generated_mean_job_laws(spark, small_dir):
    row = points.mean_generated_job_query(spark, small_dir).first()
    n = spark.read.parquet(small_dir + "/points.parquet").count()
    assert row["n"] == n and len(row["mean"]) == 3
    assert all(30.0 < x < 70.0 for x in row["mean"])


def test_random_init_kmeans_laws(spark, small_dir):
    rows = points.kmeans_random_init_query(spark, small_dir).collect()
    valid = points.valid_points(spark, small_dir).count()
    assert sum(r["n"] for r in rows) == valid and 1 <= len(rows) <= 10
