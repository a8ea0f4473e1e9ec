"""Ties between ranks that agree within 1e-12 relative."""

from __future__ import annotations

import pytest

from meridian.operators import ranking

# Nodes 1 and 2 agree to the last bits; node 3 is lower by 4e-12, which is a real difference; 5 and 4 are equal.
RANKS = [(2, 0.1), (1, 0.1 * (1 - 2e-16)), (3, 0.1 * (1 - 4e-12)), (5, 0.05), (4, 0.05)]


@pytest.mark.parametrize(("ties", "order"), [("asc", [1, 2, 3, 4, 5]), ("desc", [2, 1, 3, 5, 4])])
@pytest.mark.parametrize("block", [2, 1_000_000])
def test_order_of_ties(spark, monkeypatch, ties, order, block):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", block)
    ranks = spark.createDataFrame(RANKS, "node long, rank double")
    assert [r.node for r in ranking.sort_ranks(ranks, ties).orderBy("position").collect()] == order
    for k in range(1, 7):
        top = ranking.top_ranks(ranks, k, ties).collect()
        assert [r.node for r in top] == order[:k] and [r.position for r in top] == list(range(1, min(k, 5) + 1))
