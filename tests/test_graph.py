"""PageRank and adjacency-text behaviour on small graphs worked by hand."""

from __future__ import annotations

import os

import pytest
from meridian import session
from meridian.operators import graph as g
from meridian.operators.pagerank import pagerank, pagerank_converged, resume_pagerank, saved_steps
from meridian.operators.ranking import sort_ranks, top_ranks
from meridian.plans.adjacency_text import graph_profile, pagerank_report_job, text_graph, text_pagerank
from meridian.sources.adjacency import parse_adjacency

# A graph of 11 nodes and its known ranks
# (10 steps, damping 0.85).
GOLDEN_LINES = ["0", "1 2", "2 1", "3 0 1", "4 1 3 5", "5 1 4", "6 1 4", "7 1 4", "8 1 4", "9 4", "10 4"]
GOLDEN_RANKS = {
    0: 0.03293010178620472,
    1: 0.36323594898891015,
    2: 0.3628837280387177,
    3: 0.03938466342002968,
    4: 0.08114525762548769,
    5: 0.03938466342002968,
    6: 0.016207127344124005,
    7: 0.016207127344124005,
    8: 0.016207127344124005,
    9: 0.016207127344124005,
    10: 0.016207127344124005,
}


def lines_df(spark, lines, file_name="graph/a.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def ranks_of(df, id_col="node"):
    return {r[id_col]: r["rank"] for r in df.collect()}


def test_golden_ranks(spark):
    ranks = ranks_of(text_pagerank(lines_df(spark, GOLDEN_LINES)))
    assert set(ranks) == set(GOLDEN_RANKS)
    for node, expected in GOLDEN_RANKS.items():
        assert ranks[node] == pytest.approx(expected, rel=1e-12)


def test_golden_report_orders(spark, scratch):
    lines = lines_df(spark, GOLDEN_LINES)
    asc = pagerank_report_job(lines, scratch + "/asc", ties="asc").orderBy("position").collect()
    assert [r["node"] for r in asc] == [1, 2, 4, 3, 5, 0, 6, 7, 8, 9]
    desc = pagerank_report_job(lines, scratch + "/desc", ties="desc").orderBy("position").collect()
    assert [r["node"] for r in desc] == [1, 2, 4, 5, 3, 0, 10, 9, 8, 7]
    text = spark.read.text(scratch + "/asc/report").collect()
    assert text[0]["value"] == "Top 10 URLs with Highest Page Rank values. \t"
    assert text[1]["value"] == f"1 : {GOLDEN_RANKS[1]!r}\t" or text[1]["value"].startswith("1 : 0.3632359489889")
    assert len(text) == 11


def test_repeated_link_self_loop_dangling(spark):
    ranks = ranks_of(text_pagerank(lines_df(spark, ["0 1 1 2", "1 1", "2"]), iterations=1, damping=0.5))
    assert ranks[0] == pytest.approx(2 / 9, rel=1e-12)
    assert ranks[1] == pytest.approx(1 / 2, rel=1e-12)
    assert ranks[2] == pytest.approx(5 / 18, rel=1e-12)


def test_all_dangling_stays_uniform(spark):
    ranks = ranks_of(text_pagerank(lines_df(spark, ["0", "1", "2"]), iterations=7))
    assert all(r == pytest.approx(1 / 3, rel=1e-12) for r in ranks.values())


def test_sparse_ids_without_dangling(spark):
    ranks = ranks_of(text_pagerank(lines_df(spark, ["10 70", "70 10"])))
    assert ranks == pytest.approx({10: 0.5, 70: 0.5}, rel=1e-12)


def test_zero_iterations_is_uniform(spark):
    ranks = ranks_of(text_pagerank(lines_df(spark, ["0 1", "1 2", "2", "3 0"]), iterations=0))
    assert ranks == pytest.approx({0: 0.25, 1: 0.25, 2: 0.25, 3: 0.25})


def test_last_valid_line_wins(spark):
    tg = text_graph(lines_df(spark, ["0 1", "1 0", "0", "0 x"]))
    latest = {r["node"]: list(r["out_links"]) for r in tg.latest.collect()}
    assert latest == {0: [], 1: [0]}
    assert [r["node"] for r in g.dangling_nodes(tg.latest).collect()] == [0]


def test_later_file_wins_over_earlier_file(spark):
    lines = lines_df(spark, ["5 6", "6"], "graph/a.txt").unionByName(lines_df(spark, ["5"], "graph/b.txt"))
    latest = {r["node"]: (list(r["out_links"]), r["file_name"]) for r in text_graph(lines).latest.collect()}
    assert latest[5] == ([], "graph/b.txt")


def test_unknown_target_is_reported_and_dropped(spark):
    lines = lines_df(spark, ["0 7 7 1", "1 0"])
    tg = text_graph(lines)
    unknown = [tuple(r) for r in g.unknown_targets(tg.latest).collect()]
    assert unknown == [(0, 7, 2)]
    ranks = ranks_of(text_pagerank(lines))
    assert sum(ranks.values()) == pytest.approx(1.0, rel=1e-12)


def test_pagerank_rejects_links_outside_the_nodes(spark):
    nodes = spark.createDataFrame([(0,), (1,)], "node BIGINT")
    links = spark.createDataFrame([(0, 7), (1, 0)], "src BIGINT, dst BIGINT")
    with pytest.raises(ValueError, match="not a node"):
        pagerank(nodes, links)


def test_highest_id_first_on_ties(spark):
    ranks = text_pagerank(lines_df(spark, ["0 2", "1 2", "2 2"]))
    got = ranks_of(ranks)
    assert got[0] == pytest.approx(0.05, rel=1e-9) and got[2] == pytest.approx(0.9, rel=1e-9)
    assert [r["node"] for r in top_ranks(ranks, 10, "desc").orderBy("position").collect()] == [2, 1, 0]
    assert [r["node"] for r in top_ranks(ranks, 10, "asc").orderBy("position").collect()] == [2, 0, 1]


def test_sort_ranks_positions(spark):
    ranks = text_pagerank(lines_df(spark, GOLDEN_LINES))
    rows = sort_ranks(ranks).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 12))
    assert [r["node"] for r in rows][:6] == [1, 2, 4, 3, 5, 0]


def test_bad_tokens_are_flagged(spark):
    lines = lines_df(spark, ["0 x", "1 12a", "2 7.0", "3 １", "4 −1", " 5\t6  7 ", "", "   ", "-8 9"])
    rows = {r["line_no"]: r for r in parse_adjacency(lines).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 9}
    for i in (1, 2, 3, 4, 5):
        assert rows[i]["valid"] is False and rows[i]["node"] is None and rows[i]["error"]
    assert "'x'" in rows[1]["error"]
    assert rows[6]["valid"] and rows[6]["node"] == 5 and list(rows[6]["out_links"]) == [6, 7]
    assert rows[9]["node"] == -8


def test_profile_counts(spark):
    lines = lines_df(spark, ["0 1 1 9", "1 1", "", "2 x", "0 1 1 2", "2"])
    row = graph_profile(lines).first().asDict()
    assert row == {
        "blank_lines": 1, "invalid_lines": 1, "replaced_lines": 1, "nodes": 3, "unknown_links": 0,
        "links": 4, "distinct_links": 3, "self_loops": 1, "dangling": 1, "no_in_links": 1,
    }


def test_converged_is_a_fixed_point(spark):
    lines = lines_df(spark, GOLDEN_LINES)
    tg = text_graph(lines)
    conv = ranks_of(pagerank_converged(tg.nodes, tg.links, tolerance=1e-13))
    more = ranks_of(text_pagerank(lines, iterations=200))
    for node in conv:
        assert conv[node] == pytest.approx(more[node], rel=1e-9)
    assert sum(conv.values()) == pytest.approx(1.0, abs=1e-9)


def test_resume_finishes_a_stopped_run(spark, scratch):
    lines = lines_df(spark, GOLDEN_LINES)
    tg = text_graph(lines)
    text_pagerank(lines, iterations=4, state_dir=scratch + "/state")
    resumed = ranks_of(resume_pagerank(tg.nodes, tg.links, scratch + "/state", iterations=10))
    for node, expected in GOLDEN_RANKS.items():
        assert resumed[node] == pytest.approx(expected, rel=1e-12)


def test_resume_rejects_other_nodes(spark, scratch):
    lines = lines_df(spark, GOLDEN_LINES)
    text_pagerank(lines_df(spark, ["0 1", "1 0"]), iterations=2, state_dir=scratch + "/state")
    tg = text_graph(lines)
    with pytest.raises(ValueError, match="do not match"):
        resume_pagerank(tg.nodes, tg.links, scratch + "/state", iterations=10)


def test_parameters_are_checked(spark):
    lines = lines_df(spark, ["0 1", "1 0"])
    with pytest.raises(ValueError):
        text_pagerank(lines, iterations=-1)
    with pytest.raises(ValueError):
        text_pagerank(lines, damping=1.5)


def test_ranks_agree_across_partitionings(spark):
    lines = lines_df(spark, GOLDEN_LINES)
    a = ranks_of(text_pagerank(lines.repartition(1)))
    b = ranks_of(text_pagerank(lines.repartition(7)))
    assert a == pytest.approx(b, rel=1e-12)


def test_to_edges_keeps_repeats(spark):
    tg = text_graph(lines_df(spark, ["0 1 1 1 0", "1"]))
    rows = sorted(tuple(r) for r in g.to_edges(tg.latest).collect())
    assert rows == [(0, 0, 1, 4), (0, 1, 1, 4), (0, 2, 1, 4), (0, 3, 0, 4)]


def _power_iteration(nodes, links, steps, damping=0.85):
    """Plain-Python PageRank over explicit lists: the brute-force check."""
    n = len(nodes)
    out = {v: [d for s, d in links if s == v] for v in nodes}
    r = {v: 1.0 / n for v in nodes}
    for _ in range(steps):
        mass = sum(r[v] for v in nodes if not out[v])
        nxt = {v: (1 - damping) / n + damping * mass / n for v in nodes}
        for s, d in links:
            nxt[d] += damping * r[s] / len(out[s])
        r = nxt
    return r


def test_salted_hub_sources_give_the_same_ranks(spark):
    """A hub source split over many salt keys ranks exactly as when it is not split."""
    hub_targets = [t for t in range(1, 40)] + [3, 3, 7, 0]  # parallel links and a self-loop
    node_rows = [(v,) for v in range(45)]
    link_rows = [(0, t) for t in hub_targets] + [(1, 2), (2, 1), (5, 0), (6, 6), (44, 0), (44, 0)]
    nodes = spark.createDataFrame(node_rows, "node BIGINT")
    links = spark.createDataFrame(link_rows, "src BIGINT, dst BIGINT")
    expected = _power_iteration(list(range(45)), link_rows, 10)
    whole = ranks_of(pagerank(nodes, links))
    split = ranks_of(pagerank(nodes, links, split_links=2))
    assert set(split) == set(expected)
    for v, r in expected.items():
        assert whole[v] == pytest.approx(r, rel=1e-12)
        assert split[v] == pytest.approx(r, rel=1e-12)


def test_pagerank_step_never_shuffles_the_link_table(spark, scratch):
    """With broadcasts off, a step shuffles the ranks to the kept links' partitioning, not the links."""
    from meridian.operators.pagerank import initial_ranks, pagerank_step, prepare_graph

    nodes = spark.createDataFrame([(v,) for v in range(6)], "node BIGINT")
    links = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (3, 0), (4, 4)], "src BIGINT, dst BIGINT")
    graph = prepare_graph(nodes, links, scratch + "/graph", split_links=1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pagerank_step(graph, initial_ranks(graph), mass=1.0 / 6).collect()
        step = pagerank_step(graph, initial_ranks(graph), mass=1.0 / 6)
        plan = step._jdf.queryExecution().executedPlan().toString()
        still_kept = graph.shares.storageLevel.useMemory
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        graph.release()
    # The links are read from the kept table, which earlier steps leave in place.
    assert still_kept and "InMemoryTableScan" in plan
    # One exchange moves the ranks to (src, salt), one gathers the sums by node; the links stay put.
    assert plan.count("ENSURE_REQUIREMENTS") == 2
    assert "BroadcastExchange" not in plan
    assert not graph.shares.storageLevel.useMemory


def test_links_from_a_table_are_not_written_again(spark, scratch):
    """Merged links that were read from a table are ranked from there."""
    from meridian.operators.pagerank import prepare_graph

    nodes = spark.createDataFrame([(v,) for v in range(4)], "node BIGINT")
    pairs = spark.createDataFrame([(0, 1, 2), (0, 2, 1), (3, 0, 1)], "src BIGINT, dst BIGINT, w BIGINT")
    pairs.write.parquet(scratch + "/links")
    for stored, written in ((False, ["nodes", "pairs", "shares", "sources"]), (True, ["nodes", "shares", "sources"])):
        folder = f"{scratch}/graph_{stored}"
        graph = prepare_graph(nodes, spark.read.parquet(scratch + "/links"), folder, stored=stored)
        shares = {(r.src, r.dst): r.share for r in graph.shares.collect()}
        graph.release()
        assert shares == {(0, 1): 2 / 3, (0, 2): 1 / 3, (3, 0): 1.0}
        assert sorted(os.listdir(folder)) == written


def test_empty_graph_gives_no_ranks(spark):
    nodes = spark.createDataFrame([], "node BIGINT")
    links = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert pagerank(nodes, links).collect() == []


def test_converged_needs_few_steps_between_loosely_linked_groups(spark):
    groups = [(g + a, g + b) for g in (0, 6) for a in range(6) for b in range(6) if a != b]
    links = spark.createDataFrame(groups + [(0, 6)], "src long, dst long")
    nodes = spark.range(12).withColumnRenamed("id", "node")
    state = session.run_folder(spark, "few_steps")
    got = ranks_of(pagerank_converged(nodes, links, state_dir=state))
    assert len(saved_steps(spark, state)) < 40
    ranks = dict.fromkeys(range(12), 1 / 12)
    degree = {n: 6 if n == 0 else 5 for n in ranks}
    for _ in range(300):
        ranks = {n: 0.15 / 12 + 0.85 * sum(ranks[s] / degree[s] for s, d in groups + [(0, 6)] if d == n) for n in ranks}
    assert all(abs(got[n] / ranks[n] - 1) < 1e-9 for n in ranks)
