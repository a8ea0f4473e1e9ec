"""The running state of streaming jobs."""

from __future__ import annotations

from meridian import session
from meridian.streaming import jobs, tables


def test_seen_links_are_kept_on_disk_and_count_once(spark):
    folder = session.run_folder(spark, "stream_state_test")
    feed, table = session.join(folder, "feed"), session.join(folder, "counts")
    for first in (0, 50):  # half of the second delivery repeats the first
        links = spark.range(first, first + 100).selectExpr("id AS link_id", "id % 10 AS dst")
        links.write.mode("append").parquet(feed)
        stream = spark.readStream.schema(links.schema).parquet(feed)
        query = jobs.in_link_counts(stream, table, session.join(folder, "checkpoint"))
        query.awaitTermination()
        states = query.recentProgress[-1]["stateOperators"]
        assert len(states) == 2
        assert all("rocksdbPutCount" in state["customMetrics"] for state in states)
    got = tables.read_table(spark, table, jobs.IN_LINKS_SCHEMA).collect()
    assert {r["node_id"]: r["in_links"] for r in got} == {n: 15 for n in range(10)}
