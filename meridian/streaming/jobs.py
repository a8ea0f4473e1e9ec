"""Streaming versions of the keyed jobs: input arrives as files, results stay current.

Every job takes a streaming DataFrame (for example ``spark.readStream`` over
a folder new files land in) and returns the started ``StreamingQuery``. Its
running state lives in Spark's state store under ``checkpoint``, a folder on
shared storage: restarting a job with the same folder resumes after the last
committed micro-batch, so no row is lost or applied twice. Executors hold the
state in RocksDB, on their disks, since a long feed's state outgrows memory; a
session that names another state store keeps it. Results are
published as versioned keyed tables (see ``tables``); read them with
``tables.read_table``.

Aggregations are incremental: per micro-batch only the new rows are
aggregated (partial aggregation before the state shuffle, so a hot key costs
one partial row per task) and only the changed keys are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian import session
from meridian.functions.vectors import vector_text
from meridian.plans.web import web_ranks
from meridian.sources.adjacency import parse_adjacency
from meridian.sources.vectors import parse_vector_lines
from meridian.streaming import tables

IN_LINKS_SCHEMA = "node_id BIGINT, in_links BIGINT"
KEYED_SUMS_SCHEMA = "key BIGINT, vector_sum ARRAY<DOUBLE>, n BIGINT"
ADJACENCY_SCHEMA = "node BIGINT, out_links ARRAY<BIGINT>"
MEAN_SCHEMA = "mean ARRAY<DOUBLE>, n BIGINT"
RANKS_SCHEMA = "node_id BIGINT, rank DOUBLE"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # all stores of an executor share one cache, so more of them take no more memory
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(frame: DataFrame, sink, checkpoint: str, once: bool, mode: str = "update") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    conf = frame.sparkSession.conf
    if conf.get(_STATE_STORE, None) is not None:
        return writer.start()
    # a job that ends with the waiting input must not leave its stores' files on the executors
    wanted = _ON_DISK | {"spark.sql.streaming.stateStore.unloadOnCommit": str(once).lower()}
    added = {name: value for name, value in wanted.items() if conf.get(name, None) is None}
    for name, value in added.items():
        conf.set(name, value)
    try:
        return writer.start()  # the query copies the session's settings here
    finally:
        for name in added:
            conf.unset(name)


def _persisted(sink):
    """Run ``sink`` on a persisted micro-batch, so several reads compute it once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return apply


def in_link_counts(links: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running count of distinct links into every page, from a link feed stream.

    A re-delivered link (same ``link_id``) counts once however late it comes:
    the set of seen ids is kept in the state store, with no watermark, so
    nothing is dropped for lateness. Publishes ``node_id, in_links``.
    """
    seen = links.where(F.col("dst").isNotNull()).select("link_id", "dst").dropDuplicates(["link_id"])
    counts = seen.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_links"))
    return _start(counts, _persisted(tables.upsert_sink(table, ["node_id"])), checkpoint, once)


def _element_sums(col: str, dim: int) -> list[Column]:
    return [F.sum(F.try_element_at(F.col(col), F.lit(i + 1))).alias(f"_s{i}") for i in range(dim)]


def keyed_vector_sums(rows: DataFrame, dim: int, table: str, checkpoint: str, once: bool = True,
                      key: str = "key", col: str = "features") -> StreamingQuery:
    """Running element-wise sums and counts per key; every row counts, repeats included.

    Publishes ``key, vector_sum, n``. Vectors of one key must be
    equally long, with ``dim`` values at most, otherwise the micro-batch fails.
    """
    agg = rows.groupBy(key).agg(
        *_element_sums(col, dim),
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(col)).alias("_lo"),
        F.max(F.size(col)).alias("_hi"),
    )
    vector = F.array(*[F.col(f"_s{i}").cast("double") for i in range(dim)])
    checked = F.when(
        (F.col("_lo") != F.col("_hi")) | (F.col("_hi") > F.lit(dim)),
        F.raise_error(F.concat(F.lit("vectors of different lengths, or longer than configured, under key "),
                               F.col(key).cast("string"))),
    ).otherwise(F.slice(vector, F.lit(1), F.greatest(F.col("_hi"), F.lit(0))))
    out = agg.select(key, checked.cast("array<double>").alias("vector_sum"), F.col("n").cast("bigint").alias("n"))
    return _start(out, _persisted(tables.upsert_sink(table, [key])), checkpoint, once)


def latest_adjacency_upserts(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                             once: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep one adjacency list per node while adjacency lines stream in.

    Each valid line replaces its node's list when it is later by
    ``(file_name, line_no)`` than the one held, so the table does not depend
    on how lines are cut into micro-batches. Invalid lines are appended to
    ``quarantine`` with their file and line. Two queries share the source.
    """
    parsed = parse_adjacency(lines)
    best = (
        parsed.where(F.col("valid"))
        .groupBy("node")
        .agg(F.max_by(F.struct("out_links", "file_name", "line_no"), F.struct("file_name", "line_no")).alias("w"))
        .select("node", "w.out_links")
    )
    upserts = _start(best, _persisted(tables.upsert_sink(table, ["node"])), session.join(checkpoint, "upserts"), once)
    bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "error")
    quarantined = _start(bad, tables.append_sink(quarantine), session.join(checkpoint, "quarantine"), once, "append")
    return upserts, quarantined


def running_mean(lines: DataFrame, dim: int, table: str, quarantine: str, checkpoint: str,
                 once: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the mean of all valid vector lines current while point files stream in.

    One global running aggregate (``dim`` sums and a count) lives in the state
    store; every micro-batch publishes ``mean, n`` and, beside it, the mean as
    one tab-terminated text line. Invalid lines go to ``quarantine``.
    """
    parsed = parse_vector_lines(lines, dim)
    agg = parsed.where("valid").agg(*_element_sums("features", dim), F.count(F.lit(1)).alias("n"))
    mean = agg.where(F.col("n") > 0).select(
        F.array(*[F.col(f"_s{i}") / F.col("n") for i in range(dim)]).alias("mean"), F.col("n").cast("bigint").alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if tables.write_version(batch, table, batch_id):
            text = batch.select(vector_text("mean", "\t", "\t").alias("value"))
            text.coalesce(1).write.text(session.join(table + "_text", f"batch_{batch_id:012d}"))

    means = _start(mean, _persisted(publish), session.join(checkpoint, "mean"), once, "complete")
    bad = parsed.where(~F.col("valid")).select("file_name", "line_no")
    quarantined = _start(bad, tables.append_sink(quarantine), session.join(checkpoint, "quarantine"), once, "append")
    return means, quarantined


def live_pagerank(links: DataFrame, pages: DataFrame, folder: str, checkpoint: str, iterations: int = 10,
                  damping: float = 0.85, once: bool = True) -> StreamingQuery:
    """Republish PageRank over every link received so far, after each micro-batch.

    New links are deduplicated by ``link_id`` against all earlier ones in the
    state store and appended to ``<folder>/links``; the ranks of the whole
    graph seen so far (pages static, links as ``web_pagerank`` keeps them) are
    then recomputed and published as a version of ``<folder>/ranks``.
    """
    fresh = links.select("link_id", "src", "dst").dropDuplicates(["link_id"])
    link_table = session.join(folder, "links")
    rank_table = session.join(folder, "ranks")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # a micro-batch's own session plans without adaptive execution, which splits the links of a hub
        spark = pages.sparkSession
        tables.write_version(batch, link_table, batch_id)
        if tables.has_version(spark, rank_table, batch_id):
            return
        so_far = tables.read_appended(spark, link_table, "link_id BIGINT, src BIGINT, dst BIGINT")
        state = session.join(folder, "state", f"batch_{batch_id:012d}")
        ranks = web_ranks(pages, so_far, iterations, damping, state_dir=state)
        tables.write_version(ranks, rank_table, batch_id)

    return _start(fresh, _persisted(publish), checkpoint, once, "append")
