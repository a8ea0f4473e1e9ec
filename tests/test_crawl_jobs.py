"""Crawl jobs on a small graph, against ranks computed with NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from meridian.operators import clustering as km
from meridian.operators.graph import known_pairs
from meridian.plans import web

EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 2)

PAGES = [  # node_id, url, first_seen
    (1, "http://A.example/x", EARLY), (2, "HTTP://a.EXAMPLE/x", EARLY), (3, "http://a.example/X", EARLY),
    (4, None, EARLY), (5, None, EARLY), (6, "no scheme", LATE), (7, "http://É.example?Q", EARLY), (8, "http://é.example?Q", EARLY),
]
FEED = [  # link_id, src, dst, anchor_text, crawled_at
    (1, 1, 3, " Big \t NEWS ", EARLY), (1, 1, 3, " Big \t NEWS ", EARLY), (2, 2, 3, "big news", LATE), (3, 3, 1, None, EARLY),
    (4, 3, 2, "  ", EARLY), (5, 4, None, "big news", EARLY), (6, 5, 99, "big news", EARLY), (7, 1, 2, "É", EARLY),
    (8, 6, 5, "x", LATE), (9, 7, 8, "big\nnews", EARLY), (10, 98, 1, "big news", EARLY),
]


def ranks(nodes, links, iterations=10, damping=0.85):
    """Plain PageRank: every link is a pair of nodes."""
    place = {n: i for i, n in enumerate(nodes)}
    links = [(place[a], place[b]) for a, b in links if a in place and b in place]
    out = np.bincount([a for a, _ in links], minlength=len(nodes))
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        new = np.full(len(nodes), r[out == 0].sum() / len(nodes))
        for a, b in links:
            new[b] += r[a] / out[a]
        r = (1 - damping) / len(nodes) + damping * new
    return dict(zip(nodes, r))


@pytest.fixture(scope="module")
def crawl(spark):
    return (
        spark.createDataFrame(PAGES, "node_id long, url string, first_seen timestamp"),
        spark.createDataFrame(FEED, "link_id long, src long, dst long, anchor_text string, crawled_at timestamp"),
    )


def unique_links(late=True):
    return [(a, b) for _, a, b, _, at in {f[0]: f for f in FEED}.values() if b is not None and (late or at < LATE)]


def test_pages_of_one_address_are_ranked_as_one(spark, crawl, scratch):
    got = {r["node_id"]: (r["ids"], r["rank"]) for r in web.merged_page_ranks(*crawl, scratch).collect()}
    assert {n: ids for n, (ids, _) in got.items()} == {1: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    page = {2: 1}
    ids = [p[0] for p in PAGES]
    links = [(page.get(a, a), page.get(b, b)) for a, b in unique_links() if a in ids and b in ids]
    assert {n: r for n, (_, r) in got.items()} == pytest.approx(ranks(list(got), links), rel=1e-12)


def test_link_texts_lead_to_ranked_pages(spark, crawl, scratch):
    web_ranks = web.web_ranks(*crawl, state_dir=scratch + "/state")
    web.write_anchor_index(web.anchor_index(*crawl, web_ranks), scratch + "/index")
    got = {(r["phrase"], r["node_id"]): (r["links"], r["rank"]) for r in spark.read.parquet(scratch + "/index").collect()}
    expected = ranks([p[0] for p in PAGES], unique_links())
    assert {k: n for k, (n, _) in got.items()} == {("big news", 3): 2, ("big news", 8): 1, ("é", 2): 1, ("x", 5): 1}
    assert {k: r for k, (_, r) in got.items()} == pytest.approx({k: expected[k[1]] for k in got}, rel=1e-12)


def test_ranks_before_and_after_a_month(spark, crawl, scratch):
    got = {r["node_id"]: r for r in web.rank_change(*crawl, "2026-03-01 00:00:00", scratch).collect()}
    after = ranks([p[0] for p in PAGES], unique_links())
    before = ranks([p[0] for p in PAGES if p[2] < LATE], unique_links(late=False))
    assert {n: r["rank_after"] for n, r in got.items()} == pytest.approx(after, rel=1e-12)
    assert {n: r["rank_before"] for n, r in got.items() if r["rank_before"] is not None} == pytest.approx(before, rel=1e-12)
    assert got[6]["rank_before"] is None and got[6]["growth"] is None
    assert got[3]["growth"] == pytest.approx(after[3] * 8 / (before[3] * 7), rel=1e-12)


def test_a_hub_among_the_targets_is_split(spark, scratch):
    """With shuffle joins, the lookup of targets gives one very common target to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark.range(60_000).selectExpr("id AS node", "array(0L, 0L, id) AS out_links").repartition(8).write.parquet(scratch + "/lists")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs = known_pairs(spark.read.parquet(scratch + "/lists"))
        assert len(pairs.collect()) == 119_999
        assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_models_clustered_together_equal_models_clustered_alone(spark):
    rows = [([float(i * 37 % 101), float(i * 53 % 89)],) for i in range(500)]
    points = spark.createDataFrame(rows, "features array<double>")
    centroids = [[0.0, 0.0], [50.0, 50.0], [90.0, 10.0], [900.0, 900.0]]
    starts = [km.Model(list(range(k)), centroids[:k]) for k in range(1, 5)]
    for start, model in zip(starts, km.kmeans_each(points, starts, 3, 2)):
        alone = km.kmeans(points, start, 3, 2)
        assert np.allclose(model.centroids, alone.centroids) and model.sizes == alone.sizes
        assert model.cost == pytest.approx(km.model_cost(points, alone))
