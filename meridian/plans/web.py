"""Jobs over a crawl: a page table and a link feed.

Pages are ``node_id, url, host, first_seen``; the feed is ``link_id, src, dst,
anchor_text, crawled_at`` with re-delivered copies (equal rows under one
``link_id``). The ranked graph has every page as a node and one link per
``link_id`` whose target is resolved and whose two ends are pages; parallel
links and self-loops count.

Scale notes: the feed is deduplicated once by ``link_id`` and immediately
collapsed to weighted ``(src, dst)`` pairs, so every later join and
aggregation works on distinct pairs; hub targets are handled by partial
aggregation, and joins against the page table let Spark broadcast it only
when its runtime size is under the broadcast threshold.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.operators.pagerank import pagerank
from meridian.operators.ranking import rank_quantiles, top_ranks
from meridian.sources.adjacency import adjacency_text
from meridian.sources.reports import rank_report_lines, write_rank_report

DAMPING = 0.85
ITERATIONS = 10


def clean_links(links: DataFrame) -> DataFrame:
    """One row per ``link_id``: re-delivered copies removed, nothing else changed."""
    return links.dropDuplicates(["link_id"])


@dataclass
class WebGraph:
    pages: DataFrame  # the page table
    nodes: DataFrame  # node
    links: DataFrame  # src, dst, w: linked pages with the number of links between them


def web_graph(pages: DataFrame, feed: DataFrame) -> WebGraph:
    """Nodes are all pages; links are deduplicated, resolved links between pages."""
    return WebGraph(pages, pages.select(F.col("node_id").alias("node")), page_links(pages, feed))


def from_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The links whose source is a page."""
    return links.join(pages.select(F.col("node_id").alias("src")), "src", "left_semi")


def links_to_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The links whose target is a page."""
    return links.join(pages.select(F.col("node_id").alias("dst")), "dst", "left_semi")


def weighted_links(feed: DataFrame) -> DataFrame:
    """``src, dst, w``: resolved links with parallel ones merged and counted.

    Merging comes before the ends are looked up. A grouping by the same key
    right after such a join would keep Spark from splitting it at a hub.
    """
    links = clean_links(feed.select("link_id", "src", "dst")).where(F.col("dst").isNotNull())
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def page_links(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """``src, dst, w``: the weighted links whose two ends are pages."""
    return links_to_pages(from_pages(weighted_links(feed), pages), pages)


def read_web(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.parquet(session.table(data_dir, "web_nodes")),
        spark.read.parquet(session.table(data_dir, "web_links")),
    )


def web_ranks(pages: DataFrame, feed: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING,
              state_dir: str | None = None) -> DataFrame:
    """``node_id, rank`` of every page."""
    nodes = pages.select(F.col("node_id").alias("node"))
    ranks = pagerank(nodes, page_links(pages, feed), iterations, damping, state_dir, validate=False)
    return ranks.select(F.col("node").alias("node_id"), "rank")


def saved_web_ranks(spark: SparkSession, data_dir: str, job: str = "web_pagerank") -> DataFrame:
    """Rank the crawl, write the ranks as a table and read them back."""
    folder = session.run_folder(spark, job)
    ranks = web_ranks(*read_web(spark, data_dir), state_dir=session.join(folder, "state"))
    ranks.write.parquet(session.join(folder, "ranks"))
    return spark.read.parquet(session.join(folder, "ranks"))


def unresolved_links(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicated links that cannot enter the graph, with the first failing reason."""
    ids = pages.select(F.col("node_id"), F.lit(True).alias("known"))
    links = clean_links(feed.select("link_id", "src", "dst"))
    flagged = links.join(ids.withColumnRenamed("node_id", "src").withColumnRenamed("known", "src_known"), "src", "left")
    flagged = flagged.join(ids.withColumnRenamed("node_id", "dst").withColumnRenamed("known", "dst_known"), "dst", "left")
    reason = (
        F.when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(F.col("src_known").isNull(), F.lit("unknown_src"))
        .when(F.col("dst_known").isNull(), F.lit("unknown_dst"))
    )
    return flagged.select("link_id", "src", "dst", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_in_links(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Per page with in-links: links in, distinct sources, self-links.

    Targets are looked up after counting, when each has a single row left.
    """
    counts = from_pages(weighted_links(feed), pages).groupBy("dst").agg(
        F.sum("w").alias("in_links"),
        F.count(F.lit(1)).alias("distinct_sources"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("w")).otherwise(F.lit(0))).alias("self_links"),
    )
    return links_to_pages(counts, pages).withColumnRenamed("dst", "node_id")


def adjacency_from_links(wg: WebGraph) -> DataFrame:
    """``node_id, out_links``: each page's targets sorted ascending, repeats kept."""
    lists = wg.links.groupBy(F.col("src").alias("node_id")).agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst", F.col("w").cast("int"))))).alias("out_links")
    )
    return wg.nodes.select(F.col("node").alias("node_id")).join(lists, "node_id", "left").select(
        "node_id", F.coalesce("out_links", F.array().cast("array<bigint>")).alias("out_links")
    )


def web_graph_profile(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """One-row profile of the crawl before ranking.

    The deduplicated feed and the kept links feed several counts; they are
    kept (memory and disk) while the profile runs, so the feed is
    deduplicated once.
    """
    spark = pages.sparkSession
    links = clean_links(feed.select("link_id", "src", "dst")).persist(StorageLevel.MEMORY_AND_DISK)
    wg = web_graph(pages, links)
    wg.links.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes = pages.count()
        link_rows = feed.count()
        unresolved = unresolved_links(pages, links).groupBy().agg(
            F.count(F.lit(1)).alias("all"), F.sum((F.col("reason") == "null_dst").cast("bigint")).alias("null_dst")
        ).first()
        distinct_links = links.count()
        kept = wg.links.agg(
            F.sum("w").alias("kept"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("w")).otherwise(F.lit(0))).alias("self_loops")
        ).first()
        distinct_pairs = wg.links.count()
        dangling = wg.nodes.join(wg.links.select(F.col("src").alias("node")), "node", "left_anti").count()
        no_in = wg.nodes.join(wg.links.select(F.col("dst").alias("node")), "node", "left_anti").count()
    finally:
        wg.links.unpersist()
        links.unpersist()
    kept_links = kept["kept"] or 0
    row = (
        nodes,
        link_rows,
        distinct_links,
        link_rows - distinct_links,
        unresolved["null_dst"] or 0,
        (unresolved["all"] or 0) - (unresolved["null_dst"] or 0),
        kept_links,
        kept_links - distinct_pairs,
        kept["self_loops"] or 0,
        dangling,
        no_in,
    )
    schema = (
        "nodes BIGINT, link_rows BIGINT, links BIGINT, redelivered_rows BIGINT, null_dst BIGINT, unknown_ends BIGINT, "
        "kept_links BIGINT, parallel_links BIGINT, self_loops BIGINT, dangling BIGINT, no_in_links BIGINT"
    )
    return spark.createDataFrame([row], schema)


def top_pages(ranks: DataFrame, pages: DataFrame, k: int = 100) -> DataFrame:
    """``position, node_id, url, host, rank`` of the k best pages."""
    top = top_ranks(ranks, k, "asc", id_col="node_id")
    # At most k rows: broadcasting them bounds the join by k.
    return (
        pages.select("node_id", "url", "host")
        .join(F.broadcast(top), "node_id")
        .select("position", "node_id", "url", "host", "rank")
    )


def host_rank(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """``host, pages, rank_sum`` with hosts compared case-insensitively."""
    return (
        pages.select("node_id", F.lower("host").alias("host"))
        .join(ranks, "node_id")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"))
    )


def linking_hosts(wg: WebGraph) -> DataFrame:
    """Per target host: how many distinct hosts link into it.

    The count is exact, so it meets any error bound: links become distinct
    ``(target host, source host)`` pairs (deduplicated map-side before the
    shuffle, so a hot target host sends one row per source host and task),
    then each target host counts its pairs in a second partial aggregation.
    A sketch (``approx_count_distinct``) would save little, since the pairs
    are already far fewer than the links, and is off by one or more for
    small counts.
    """
    hosts = wg.pages.select("node_id", F.lower("host").alias("host")).where(F.col("host").isNotNull())
    src_hosts = hosts.select(F.col("node_id").alias("src"), F.col("host").alias("src_host"))
    dst_hosts = hosts.select(F.col("node_id").alias("dst"), F.col("host").alias("dst_host"))
    pairs = wg.links.join(src_hosts, "src").join(dst_hosts, "dst").select("dst_host", "src_host").distinct()
    return pairs.groupBy(F.col("dst_host").alias("host")).agg(F.count(F.lit(1)).alias("approx_sources"))


def top_linked_pages(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k pages with the most distinct in-links in the feed.

    Counting runs on ``(dst, link_id)`` pairs deduplicated with partial
    aggregation, then per page; only k rows leave the tasks at the end, so the
    memory per task is bounded by Spark's spilling aggregation, not by the
    number of pages. The counts are exact.
    """
    per_page = (
        feed.where(F.col("dst").isNotNull())
        .select("dst", "link_id")
        .distinct()
        .groupBy(F.col("dst").alias("node_id"))
        .agg(F.count(F.lit(1)).alias("approx_in_links"))
    )
    return per_page.orderBy(F.desc("approx_in_links"), F.asc("node_id")).limit(k)


def address(url: str = "url") -> Column:
    """A url with the ASCII letters of its scheme and host in lower case; the path keeps its case."""
    host = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    return F.concat(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.expr(f"substring({url}, length(regexp_extract({url}, r'(?s)^(.*?://[^/?#]*)', 1)) + 1)"))


def merged_page_ranks(pages: DataFrame, feed: DataFrame, folder: str, iterations: int = ITERATIONS,
                      damping: float = DAMPING) -> DataFrame:
    """``node_id, ids, rank``: pages of one address ranked as one, under the lowest of their ids.

    Links are redirected to the merged pages; those that become parallel or
    self-loops still count. Pages without a url stay alone. Merged pages and
    redirected links are stored before they are joined, so that Spark can split
    an address or a target that a large share of the rows has.
    """
    spark = pages.sparkSession
    # a page without a url is its own group, so that null urls never meet in one task
    keyed = pages.select("node_id", address().alias("address"), F.when(F.col("url").isNull(), F.col("node_id")).alias("alone"))
    merged = keyed.groupBy("address", "alone").agg(F.min("node_id").alias("page"), F.count(F.lit(1)).alias("ids"))
    merged.write.parquet(session.join(folder, "merged"))
    merged = spark.read.schema(merged.schema).parquet(session.join(folder, "merged"))
    shared = merged.where("ids > 1").select("address", "page")
    # only ids that aren't their page's lowest need a new name
    moved = keyed.join(shared, "address").where("node_id != page").select("node_id", "page")
    moved.write.parquet(session.join(folder, "moved"))
    moved = spark.read.schema(moved.schema).parquet(session.join(folder, "moved"))
    links = page_links(pages, feed)
    for end in ("src", "dst"):
        links = links.join(moved.select(F.col("node_id").alias(end), F.col("page").alias(f"{end}_page")), end, "left")
    ends = [F.coalesce(f"{end}_page", end).alias(end) for end in ("src", "dst")]
    links = links.select(*ends, "w").groupBy("src", "dst").agg(F.sum("w").alias("w"))
    ranks = pagerank(merged.select(F.col("page").alias("node")), links, iterations, damping, session.join(folder, "state"), validate=False)
    return merged.join(ranks, merged.page == ranks.node).select(F.col("page").alias("node_id"), "ids", "rank")


def anchor_index(pages: DataFrame, feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """``phrase, node_id, links, rank``: for each link text the pages it leads to.

    A phrase is the anchor text in lower case, with each run of white space as
    one blank and none at the ends. Links without one give no entry. Links are
    counted per phrase and page before ranks (``node_id, rank``) are looked up.
    """
    phrase = F.lower(F.trim(F.regexp_replace("anchor_text", r"[ \t\r\n]+", " ")))
    links = clean_links(feed.select("link_id", "src", "dst", "anchor_text")).withColumn("phrase", phrase)
    links = from_pages(links.where(F.col("dst").isNotNull() & (F.col("phrase") != "")), pages)
    counts = links.groupBy("phrase", F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("links"))
    return counts.join(ranks.select("node_id", "rank"), "node_id").select("phrase", "node_id", "links", "rank")


def write_anchor_index(index: DataFrame, path: str) -> None:
    """Write the index in order of phrase, best page first, so that a search reads only the files that hold its phrase."""
    index.repartitionByRange("phrase", "node_id").sortWithinPartitions("phrase", F.desc("rank"), "node_id").write.parquet(path)


def rank_change(pages: DataFrame, feed: DataFrame, since: str, folder: str) -> DataFrame:
    """``node_id, rank_before, rank_after, growth``: page ranks without and with what the crawl found from ``since`` on.

    ``since`` is a UTC timestamp. ``growth`` compares a page's rank relative to
    the average page of its graph, and is null for pages that are new.
    """
    spark = pages.sparkSession
    start = F.to_timestamp(F.lit(f"{since}+00:00"))
    known = pages.where(F.col("first_seen") < start)
    # copies of a link are removed and parallel links merged once for the two graphs; old: links found before
    old = F.coalesce(F.col("crawled_at") < start, F.lit(False)).alias("old")
    links = feed.select("link_id", "src", "dst", old).groupBy("link_id").agg(
        F.first("src").alias("src"), F.first("dst").alias("dst"), F.max("old").alias("old")
    )
    pairs = links.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"), F.count_if("old").alias("old"))
    pairs = links_to_pages(from_pages(pairs, pages), pages)
    pairs.write.parquet(session.join(folder, "links"), compression="zstd")
    pairs = spark.read.schema(pairs.schema).parquet(session.join(folder, "links"))
    earlier = pairs.where("old > 0").select("src", "dst", F.col("old").alias("w"))

    def ranks(nodes: DataFrame, links: DataFrame, name: str, stored: bool) -> DataFrame:
        nodes = nodes.select(F.col("node_id").alias("node"))
        ranked = pagerank(nodes, links, ITERATIONS, DAMPING, session.join(folder, name), validate=False, stored=stored)
        return ranked.select(F.col("node").alias("node_id"), "rank")

    before = ranks(known, links_to_pages(from_pages(earlier, known), known), "before", False)
    after = ranks(pages, pairs.drop("old"), "after", True)
    grown = F.lit(float(pages.count())) / F.lit(float(max(known.count(), 1)))
    both = after.withColumnRenamed("rank", "rank_after").join(before.withColumnRenamed("rank", "rank_before"), "node_id", "left")
    return both.select("node_id", "rank_before", "rank_after", (F.col("rank_after") / F.col("rank_before") * grown).alias("growth"))


# Jobs on a data folder's web_nodes and web_links tables -----------------------------------


def web_pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every crawled page, written as a table."""
    return saved_web_ranks(spark, data_dir)


def web_top_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-ranked pages with their addresses."""
    pages, _ = read_web(spark, data_dir)
    return top_pages(saved_web_ranks(spark, data_dir), pages, 100)


def host_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total PageRank per host."""
    pages, _ = read_web(spark, data_dir)
    return host_rank(saved_web_ranks(spark, data_dir), pages)


def approx_rank_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of the page ranks."""
    return rank_quantiles(saved_web_ranks(spark, data_dir), [0.5, 0.9, 0.99, 0.999])


def write_rank_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-10 text report of the crawl's ranks, written as one file."""
    folder = session.run_folder(spark, "rank_report")
    top = top_ranks(saved_web_ranks(spark, data_dir), 10, "asc", id_col="node_id")
    lines = rank_report_lines(top, 10, id_col="node_id")
    lines.write.parquet(session.join(folder, "lines"))
    lines = spark.read.parquet(session.join(folder, "lines"))
    write_rank_report(lines, session.join(folder, "report"))
    return lines


def clean_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link feed without re-delivered copies, written as a table."""
    folder = session.run_folder(spark, "clean_links")
    _, feed = read_web(spark, data_dir)
    clean_links(feed).write.parquet(session.join(folder, "links"))
    return spark.read.parquet(session.join(folder, "links"))


def unresolved_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of links that cannot enter the graph."""
    folder = session.run_folder(spark, "unresolved_links")
    unresolved_links(*read_web(spark, data_dir)).write.parquet(session.join(folder, "quarantine"))
    return spark.read.parquet(session.join(folder, "quarantine"))


def page_in_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-link counts per page."""
    return page_in_links(*read_web(spark, data_dir))


def adjacency_from_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lists built from the feed, also exported as adjacency text."""
    folder = session.run_folder(spark, "adjacency_from_links")
    adjacency = adjacency_from_links(web_graph(*read_web(spark, data_dir)))
    adjacency.write.parquet(session.join(folder, "adjacency"))
    adjacency = spark.read.parquet(session.join(folder, "adjacency"))
    adjacency_text(adjacency, "node_id").select("line").write.text(session.join(folder, "text"))
    return adjacency


def web_graph_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the crawl tables."""
    return web_graph_profile(*read_web(spark, data_dir))


def approx_top_linked_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most linked-to pages of the feed."""
    _, feed = read_web(spark, data_dir)
    return top_linked_pages(feed, 20)


def approx_linking_hosts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct linking hosts per host."""
    return linking_hosts(web_graph(*read_web(spark, data_dir)))


def top_ranks_ties_desc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked pages, the higher id first on ties."""
    return top_ranks(saved_web_ranks(spark, data_dir), 10, "desc", id_col="node_id").select("position", "node_id", "rank")


def merged_page_ranks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the crawled pages with copies under one address merged."""
    return merged_page_ranks(*read_web(spark, data_dir), session.run_folder(spark, "merged_page_ranks"))


def anchor_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index of the crawl's link texts, written as a table."""
    path = session.join(session.run_folder(spark, "anchor_index"), "index")
    write_anchor_index(anchor_index(*read_web(spark, data_dir), saved_web_ranks(spark, data_dir)), path)
    return spark.read.parquet(path)


def web_rank_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How page ranks changed with the last month of the crawl."""
    return rank_change(*read_web(spark, data_dir), "2026-03-01 00:00:00", session.run_folder(spark, "web_rank_change"))
