"""Jobs that take text files by path: graph ranking and k-means that goes on from its own files."""

from __future__ import annotations

import os

import pytest
from meridian.plans.adjacency_text import rank_text_files
from meridian.plans.point_files import cluster_files, continue_files, last_saved
from meridian.sources.adjacency import read_adjacency
from meridian.sources.lines import read_lines, scan_lines
from meridian.sources.reports import read_rank_report
from test_graph import GOLDEN_LINES, GOLDEN_RANKS


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)
    return os.path.join(folder, name)


def test_graph_file_in_report_out(spark, scratch):
    # node 9 first lists other targets; its later line wins, and the bad line is set aside with its number
    write(scratch + "/in", "a.txt", "9 1 2 3\n" + "\n".join(GOLDEN_LINES[:5]) + "\n\nx y\n")
    write(scratch + "/in", "b.txt", "\n".join(GOLDEN_LINES[5:]) + "\n")
    top = rank_text_files(spark, scratch + "/in", scratch + "/out").orderBy("position").collect()
    assert [r["node"] for r in top] == [1, 2, 4, 3, 5, 0, 6, 7, 8, 9]
    report = read_rank_report(spark, scratch + "/out/report").orderBy("position").collect()
    assert [(r["position"], r["node"], r["rank"]) for r in report] == [(r["position"], r["node"], r["rank"]) for r in top]
    for row in report:
        assert row["rank"] == pytest.approx(GOLDEN_RANKS[row["node"]], rel=1e-12)
    bad = spark.read.parquet(scratch + "/out/quarantine/invalid_lines").collect()
    assert [(os.path.basename(r["file_name"]), r["line_no"]) for r in bad] == [("a.txt", 8)]


def test_graph_file_without_nodes_gives_an_empty_report(spark, scratch):
    path = write(scratch + "/in", "a.txt", "\n  \n")
    assert rank_text_files(spark, path, scratch + "/out").count() == 0
    assert read_rank_report(spark, scratch + "/out/report").count() == 0
    assert spark.read.text(scratch + "/out/report").count() == 1


def test_lines_of_split_files_are_numbered_where_they_lie(spark, scratch):
    lines = [f"{i} {'x' * (i % 50)}" for i in range(3000)]
    path = write(scratch + "/in", "a.txt", "\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        read = read_lines(spark, path)
        assert [r["value"] for r in read.orderBy("line_no").collect()] == lines
        assert [r["line_no"] for r in read.orderBy("line_no").collect()] == list(range(1, 3001))
        assert "Exchange hashpartitioning" not in read._jdf.queryExecution().executedPlan().toString()
        placed = scan_lines(spark, path)
        assert placed.rdd.getNumPartitions() > 3
        assert [r["value"] for r in placed.orderBy("file_path", "place").collect()] == lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_adjacency_files(spark, scratch):
    write(scratch + "/in", "a.txt", "1 2 2\n3\n")
    rows = read_adjacency(spark, scratch + "/in").orderBy("line_no").collect()
    assert [(r["line_no"], r["node"], r["out_links"]) for r in rows] == [(1, 1, [2, 2]), (2, 3, [])]


@pytest.fixture()
def point_files(scratch):
    points = [f"{(i * 37) % 101 / 7} {(i * 53) % 89 / 5}" for i in range(400)]
    write(scratch + "/data", "data_0", "\n".join(points[:150]) + "\n1 2 3\n")
    write(scratch + "/data", "data_1", "\n\n" + "\n".join(points[150:]))
    write(scratch + "/start", "centroid_file", "1 1\n5 5\n9 9\n14 2\n500 500\n")
    return scratch


def values(model):
    return [(r["cluster_id"], [round(x, 9) for x in r["centroid"]], r["n"]) for r in model.orderBy("cluster_id").collect()]


def test_kmeans_goes_on_from_its_own_files(spark, point_files):
    data, start = point_files + "/data", point_files + "/start"
    whole = values(cluster_files(spark, data, start, point_files + "/whole", 6, 2))
    assert len(whole) == 4 and sum(n for *_, n in whole) == 400
    cluster_files(spark, data, start, point_files + "/run", 3, 2)
    # the third step was cut off: its last line has one number only
    (part,) = [f for f in os.listdir(point_files + "/run/out/step_2") if f.startswith("part-")]
    for name in (part, f".{part}.crc"):
        os.remove(f"{point_files}/run/out/step_2/{name}")
    write(point_files + "/run/out/step_2", part, "1.0\t2.0\t\n3.0\t\n")
    assert last_saved(spark, point_files + "/run", 2)[0] == 1
    assert values(continue_files(spark, data, point_files + "/run", 4, 2)) == whole
    steps = sorted(n for n in os.listdir(point_files + "/run/out") if n[-1].isdigit() and "." not in n)
    assert steps == [f"step_{i}" for i in range(6)]
    # without steps to go the sizes are counted under the saved model
    assert sum(n for *_, n in values(continue_files(spark, data, point_files + "/run", 0, 2))) == 400


def test_kmeans_without_saved_models_fails(spark, point_files):
    with pytest.raises(ValueError, match="no complete saved model"):
        continue_files(spark, point_files + "/data", point_files + "/none", 1, 2)
