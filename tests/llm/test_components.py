"""Connected components on small link tables."""

from __future__ import annotations

from meridian.llm import components


def groups(spark, links):
    found = {}
    for row in components.components(spark, spark.createDataFrame(links, "x long, y long"), "x", "y").collect():
        found.setdefault(row.root, set()).add(row.node)
    assert all(root in nodes for root, nodes in found.items())
    return sorted(map(sorted, found.values()))


def test_chains_stars_and_odd_rows(spark):
    links = [(1, 2), (2, 1), (2, 2), (2, 3), (9, 9), (None, 4), (5, None), (7, 6), (7, 8), (7, 6)]
    assert groups(spark, links) == [[1, 2, 3], [6, 7, 8]]
    assert groups(spark, []) == []


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []

    def stored(spark, df, folder, name):
        written.append(name)
        return real(spark, df, folder, name)

    real = components.stored
    monkeypatch.setattr(components, "stored", stored)
    assert groups(spark, [(i, i + 1) for i in range(500)]) == [list(range(501))]
    assert sum(name.startswith("map") for name in written) <= 14
