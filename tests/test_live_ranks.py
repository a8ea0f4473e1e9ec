"""The live PageRank job plans its rankings as a batch job does."""

from __future__ import annotations

from meridian import session
from meridian.streaming import jobs


def test_live_ranks_use_adaptive_execution(spark, monkeypatch):
    folder = session.run_folder(spark, "live_ranks_test")
    links = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (2, 2, 1)], "link_id long, src long, dst long")
    links.write.parquet(session.join(folder, "feed"))
    pages = spark.createDataFrame([(1,), (2,)], "node_id long")
    adaptive = []

    def ranks(pages, feed, *_, **__):
        adaptive.append(feed.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return pages.selectExpr("node_id", "0.5D AS rank")

    monkeypatch.setattr(jobs, "web_ranks", ranks)
    stream = spark.readStream.schema(links.schema).parquet(session.join(folder, "feed"))
    jobs.live_pagerank(stream, pages, session.join(folder, "live"), session.join(folder, "checkpoint")).awaitTermination()
    assert adaptive == ["true"]
