"""Jobs over adjacency-list text: parsing, profiling, ranking and reports.

Input is a lines table ``file_name, line_no, line`` (one row per physical line,
as ``read_lines`` gives for files). The graph is: per node, the valid line last
by ``(file_name, line_no)``; nodes are those lines' first ids; links to targets
that are not nodes are dropped. Each ``*_query(spark, data_dir)`` function runs
the job on the ``adjacency_lines`` table of a data folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.functions.text import is_blank
from meridian.operators import graph as g
from meridian.operators.pagerank import pagerank, pagerank_converged, resume_pagerank
from meridian.operators.ranking import sort_ranks, top_ranks
from meridian.sources.adjacency import parse_adjacency
from meridian.sources.lines import line_offsets, number_lines, scan_lines
from meridian.sources.reports import rank_report_lines, write_rank_report

DAMPING = 0.85
ITERATIONS = 10


@dataclass
class TextGraph:
    parsed: DataFrame  # file_name, line_no, node, out_links, valid, error
    latest: DataFrame  # node, out_links, file_name, line_no
    nodes: DataFrame  # node
    links: DataFrame  # src, dst, w: linked pairs with their repeats (known targets only)


def text_graph(lines: DataFrame) -> TextGraph:
    """Parse lines and reduce them to the ranked graph."""
    parsed = parse_adjacency(lines)
    latest = g.latest_adjacency(parsed)
    adjacency = latest.select("node", "out_links")
    return TextGraph(parsed, latest, adjacency.select("node"), g.known_pairs(adjacency))


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(session.table(data_dir, "adjacency_lines"))


def graph_profile(lines: DataFrame) -> DataFrame:
    """One-row profile: line dirt, node and link counts, dangling and unreached nodes.

    The counts are a handful of aggregations over the same parsed lines and
    links; those are kept (memory and disk) while the profile runs, so the
    text is tokenised once.
    """
    spark = lines.sparkSession
    tg = text_graph(lines)
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (tg.parsed, tg.latest, tg.links)]
    try:
        row = _profile_row(lines, tg)
    finally:
        for df in kept:
            df.unpersist()
    schema = (
        "blank_lines BIGINT, invalid_lines BIGINT, replaced_lines BIGINT, nodes BIGINT, unknown_links BIGINT, "
        "links BIGINT, distinct_links BIGINT, self_loops BIGINT, dangling BIGINT, no_in_links BIGINT"
    )
    return spark.createDataFrame([row], schema)


def _profile_row(lines: DataFrame, tg: TextGraph) -> tuple:
    parsed_counts = lines.select(is_blank("line").alias("blank")).agg(
        F.sum(F.col("blank").cast("bigint")).alias("blank_lines")
    ).first()
    valid_counts = tg.parsed.agg(
        F.sum((~F.col("valid")).cast("bigint")).alias("invalid"), F.sum(F.col("valid").cast("bigint")).alias("valid")
    ).first()
    nodes = tg.nodes.count()
    ids = tg.nodes.select(F.col("node").alias("dst"), F.lit(True).alias("known"))
    entries = g.to_edges(tg.latest).select("src", "dst").join(ids, "dst", "left")
    link_counts = entries.agg(
        F.sum(F.col("known").isNull().cast("bigint")).alias("unknown"),
        F.sum(F.col("known").isNotNull().cast("bigint")).alias("links"),
        F.sum((F.col("known").isNotNull() & (F.col("src") == F.col("dst"))).cast("bigint")).alias("self_loops"),
    ).first()
    distinct_links = tg.links.count()
    dangling = tg.nodes.join(tg.links.select(F.col("src").alias("node")), "node", "left_anti").count()
    no_in = tg.nodes.join(tg.links.select(F.col("dst").alias("node")), "node", "left_anti").count()
    return (
        parsed_counts["blank_lines"] or 0,
        valid_counts["invalid"] or 0,
        (valid_counts["valid"] or 0) - nodes,
        nodes,
        link_counts["unknown"] or 0,
        link_counts["links"] or 0,
        distinct_links,
        link_counts["self_loops"] or 0,
        dangling,
        no_in,
    )


def text_pagerank(lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING,
                  state_dir: str | None = None) -> DataFrame:
    """``node, rank`` of the text graph after a fixed number of steps."""
    tg = text_graph(lines)
    return pagerank(tg.nodes, tg.links, iterations, damping, state_dir, validate=False)


def pagerank_report_job(lines: DataFrame, output_dir: str, iterations: int = ITERATIONS, damping: float = DAMPING,
                        k: int = 10, ties: str = "asc", numbered: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rank the text graph and write the top-k report.

    Writes ``<output_dir>/quarantine/invalid_lines`` (lines that do not parse,
    with file and line), ``<output_dir>/quarantine/unknown_links`` (links to
    targets that are not nodes), the ranks after every step under
    ``<output_dir>/state`` (the last one is the result), and the report text
    at ``<output_dir>/report``. Returns ``position, node, rank``.

    The text is tokenised once: the parsed lines and the winning lists are
    kept (memory and disk) while the quarantine tables and the graph are
    built from them, then released. ``numbered`` may put line numbers on the
    invalid lines if ``line_no`` holds only their order.
    """
    spark = lines.sparkSession
    tg = text_graph(lines)
    kept = [tg.parsed.persist(StorageLevel.MEMORY_AND_DISK), tg.latest.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        invalid = tg.parsed.where(~F.col("valid")).select("file_name", "line_no", "error")
        invalid = numbered(invalid) if numbered else invalid
        invalid.write.parquet(session.join(output_dir, "quarantine", "invalid_lines"))
        g.unknown_targets(tg.latest.select("node", "out_links")).write.parquet(
            session.join(output_dir, "quarantine", "unknown_links")
        )
        ranks = pagerank(tg.nodes, tg.links, iterations, damping, session.join(output_dir, "state"), validate=False)
    finally:
        for df in kept:
            df.unpersist()
    top = top_ranks(ranks, k, ties)
    top.write.parquet(session.join(output_dir, "top"))
    top = spark.read.parquet(session.join(output_dir, "top"))
    write_rank_report(rank_report_lines(top, k), session.join(output_dir, "report"))
    return top.select("position", "node", "rank")


def rank_text_files(spark: SparkSession, input_paths: str | list[str], output_dir: str, iterations: int = ITERATIONS,
                    damping: float = DAMPING, k: int = 10, ties: str = "asc") -> DataFrame:
    """Rank the pages of graph text files and write the top-k report to ``<output_dir>/report``.

    ``input_paths`` names files or folders of ``node target target ...`` lines;
    of a node's lines the last one wins, in order of path and place. The text
    is read where it lies: only invalid lines, if any, get line numbers. See
    ``pagerank_report_job`` for the other outputs and the result.
    """
    scanned = scan_lines(spark, input_paths)

    def numbered(invalid: DataFrame) -> DataFrame:
        placed = invalid.select(F.col("file_name").alias("file_path"), "file_name", F.col("line_no").alias("place"), "error")
        if placed.isEmpty():
            return placed.select("file_name", F.lit(0).cast("bigint").alias("line_no"), "error")
        return number_lines(placed, line_offsets(scanned)).select("file_name", "line_no", "error")

    lines = scanned.select(F.col("file_path").alias("file_name"), F.col("place").alias("line_no"), F.col("value").alias("line"))
    return pagerank_report_job(lines, output_dir, iterations, damping, k, ties, numbered)


# Jobs on a data folder's adjacency_lines table -------------------------------------------


def read_adjacency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line parsed, invalid lines flagged with an error."""
    return parse_adjacency(adjacency_lines(spark, data_dir))


def latest_adjacency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One adjacency list per node: its last valid line wins."""
    return text_graph(adjacency_lines(spark, data_dir)).latest


def unknown_targets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links in the winning lists whose target begins no valid line."""
    return g.unknown_targets(text_graph(adjacency_lines(spark, data_dir)).latest)


def graph_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the adjacency text graph before ranking."""
    return graph_profile(adjacency_lines(spark, data_dir))


def node_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree, distinct out-degree and in-degree of every node (known links only)."""
    tg = text_graph(adjacency_lines(spark, data_dir))
    return g.degrees(tg.nodes, tg.links)


def dangling_nodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that keep no out-link once unknown targets are dropped."""
    tg = text_graph(adjacency_lines(spark, data_dir))
    return tg.nodes.join(tg.links.select(F.col("src").alias("node")), "node", "left_anti")


def out_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every node's winning list: repeats and unknown targets counted, 0 when dangling."""
    return g.out_degrees(text_graph(adjacency_lines(spark, data_dir)).latest)


def node_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """N, the number of nodes, as one row."""
    latest = text_graph(adjacency_lines(spark, data_dir)).latest
    return latest.agg(F.count(F.lit(1)).alias("nodes"))


def dangling_mass_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling nodes and the rank they hold after 10 PageRank steps."""
    tg = text_graph(adjacency_lines(spark, data_dir))
    ranks = pagerank(tg.nodes, tg.links, ITERATIONS, DAMPING, validate=False)
    dangling = tg.nodes.join(tg.links.select(F.col("src").alias("node")), "node", "left_anti")
    return g.dangling_mass(ranks, dangling)


def to_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning lists exploded to one row per entry, unknown targets included."""
    return g.to_edges(text_graph(adjacency_lines(spark, data_dir)).latest)


def pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every node after 10 steps, written as a table."""
    out = session.run_folder(spark, "pagerank")
    ranks = text_pagerank(adjacency_lines(spark, data_dir), state_dir=session.join(out, "state"))
    ranks.write.parquet(session.join(out, "ranks"))
    return spark.read.parquet(session.join(out, "ranks"))


def pagerank_change_history(lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING,
                            state_dir: str | None = None) -> list[tuple[int, float, float, float]]:
    """Per step of a PageRank run: ``(step, l1_change, max_relative_change, dangling_mass)``.

    The metrics are observed while each step is written, so watching
    convergence costs no extra pass; one tuple per step reaches the driver.
    """
    history: list[tuple[int, float, float, float]] = []

    def record(i: int, seen: dict) -> None:
        history.append((i, float(seen["l1_change"]), float(seen["change"]), float(seen["mass"])))

    tg = text_graph(lines)
    pagerank(tg.nodes, tg.links, iterations, damping, state_dir, validate=False, on_step=record)
    return history


def pagerank_change_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the ranks move in each of the 10 steps, and the dangling mass after each."""
    out = session.run_folder(spark, "pagerank_change_history")
    history = pagerank_change_history(adjacency_lines(spark, data_dir), state_dir=session.join(out, "state"))
    return spark.createDataFrame(
        history, "step INT, l1_change DOUBLE, max_relative_change DOUBLE, dangling_mass DOUBLE"
    )


def pagerank_step_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PageRank step from uniform ranks, written as a table."""
    out = session.run_folder(spark, "pagerank_step")
    return text_pagerank(adjacency_lines(spark, data_dir), iterations=1, state_dir=session.join(out, "state"))


def pagerank_converged_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every node iterated to a fixed point."""
    tg = text_graph(adjacency_lines(spark, data_dir))
    return pagerank_converged(tg.nodes, tg.links, DAMPING, validate=False)


def sort_ranks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node in rank order with its position."""
    return sort_ranks(text_pagerank(adjacency_lines(spark, data_dir)))


def pagerank_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 report, lower node id first on ties."""
    out = session.run_folder(spark, "pagerank_job")
    return pagerank_report_job(adjacency_lines(spark, data_dir), out, ties="asc")


def pagerank_job_ties_desc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 report, higher node id first on ties."""
    out = session.run_folder(spark, "pagerank_job")
    return pagerank_report_job(adjacency_lines(spark, data_dir), out, ties="desc")


def resume_text_pagerank(lines: DataFrame, state_dir: str, iterations: int = ITERATIONS,
                         damping: float = DAMPING) -> DataFrame:
    """Finish a stopped PageRank run on the text graph from its saved steps."""
    tg = text_graph(lines)
    return resume_pagerank(tg.nodes, tg.links, state_dir, iterations, damping, validate=False)
