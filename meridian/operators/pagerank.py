"""PageRank with dangling-node handling, as a sequence of Spark jobs.

With damping ``d``, ``N`` nodes and out-degree ``L(u)`` (repeats and
self-loops counted), one synchronous step is::

    r'(v) = (1 - d)/N + d * (sum over links u->v of r(u)/L(u) + D/N)

where ``D`` is the rank held by nodes without links; ranks start at ``1/N`` and
always sum to 1.

Plan per step: the fixed link table ``src, salt, dst, share`` (parallel links
merged, ``share = multiplicity / L(src)``) is joined with the current ranks on
``(src, salt)``; the products, together with one zero row per node, are summed
by node in one two-phase aggregation (partial sums per task, so a hub target
never overloads one reducer, and nodes without in-links keep their row without
a second join). ``D`` of the next step is observed while a step's ranks are
written (``Observation``, collected in the write's final stage, so it costs
no extra job); only a step without a known ``D`` computes it as a scalar
subquery.

The link table is the largest input and never changes, so it is hash-
partitioned on ``(src, salt)`` into partitions of about
``LINKS_PER_PARTITION`` links and sorted once, then kept (memory and disk)
for the whole run: while the ranks are small Spark broadcasts them and the
links stay put; when they are not, only the ranks are shuffled to the links'
partitioning, never the links. A source with more than ``split_links``
distinct targets is salted: its links spread over ``ceil(targets /
split_links)`` keys by a hash of the target, and its rank is sent once per
key, so a source holding a third of all links still fills many tasks.

Every step's ranks are written as a Parquet table under the run's state folder
and read back. That cuts the lineage (plans never grow with the step count and
a lost executor never replays earlier steps) and lets a stopped run resume
from its last finished step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meridian import session


# Most distinct targets one (source, salt) key holds before a source is split.
SPLIT_LINKS = 1_000_000

# Links per partition of the kept link table (about 100 MB of rows in memory).
LINKS_PER_PARTITION = 2_000_000

# Moves shrink steadily when their factor changes by less than this share of its distance to 1.
STEADY = 0.001

# Called after each step with the step number and its observed metrics.
StepHook = Callable[[int, dict], None]


@dataclass
class LinkGraph:
    """A graph prepared for ranking: written once, read by every step."""

    nodes: DataFrame  # node, dangling, fanout
    shares: DataFrame  # src, salt, dst, share; partitioned on (src, salt) and kept
    n: int
    view: str  # the kept link table's temporary view, for the step statement

    def release(self) -> None:
        """Drop the run's view and the kept link table."""
        self.shares.sparkSession.catalog.dropTempView(self.view)
        self.shares.unpersist()


def _check_parameters(iterations: int, damping: float) -> None:
    if iterations < 0:
        raise ValueError(f"iterations must be >= 0, got {iterations}")
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")


def check_links(nodes: DataFrame, links: DataFrame) -> None:
    """Fail when a link starts or ends outside the node set (rank would leak)."""
    ids = nodes.select(F.col("node").alias("id"))
    for end in ("src", "dst"):
        stray = links.join(ids, links[end] == ids["id"], "left_anti")
        if not stray.isEmpty():
            row = stray.first()
            raise ValueError(f"link {row['src']} -> {row['dst']} has a {end} that is not a node")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_graph(nodes: DataFrame, links: DataFrame, folder: str, validate: bool = True,
                  split_links: int = SPLIT_LINKS, stored: bool = False) -> LinkGraph:
    """Write the node table and the weighted link table that every step reads.

    ``nodes`` has a ``node`` column with distinct ids; ``links`` has ``src,
    dst`` pairs between nodes, one row per link (repeats count), or one row
    per pair and its number of links ``w``. With ``stored`` they are such pairs
    read from a table, which is not written again. The link table is returned
    partitioned on ``(src, salt)`` and persisted; call
    ``release()`` when the run is over.
    """
    if split_links < 1:
        raise ValueError(f"split_links must be >= 1, got {split_links}")
    spark = nodes.sparkSession
    if validate:
        check_links(nodes, links)
    pairs = links if "w" in links.columns else links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    # Both sides of the join are read from storage: the link pipeline runs
    # once, and Spark can split a source that holds a large share of all links.
    pairs = pairs if stored else _written(pairs, session.join(folder, "pairs"))
    fanout = F.ceil(F.count(F.lit(1)) / F.lit(split_links)).cast("int")
    sources = pairs.groupBy("src").agg(F.sum("w").alias("out_degree"), fanout.alias("fanout"))
    sources = _written(sources, session.join(folder, "sources"))
    shares = pairs.join(sources, "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), F.col("fanout")).cast("int").alias("salt"),
        "dst",
        (F.col("w") / F.col("out_degree")).alias("share"),
    )
    counted = Observation()
    shares = _written(shares.observe(counted, F.count(F.lit(1)).alias("links")), session.join(folder, "shares"))
    node_table = (
        nodes.select("node")
        .join(sources.select(F.col("src").alias("node"), "fanout"), "node", "left")
        .select("node", F.col("fanout").isNull().alias("dangling"), F.coalesce("fanout", F.lit(0)).alias("fanout"))
    )
    # N is observed while the node table is written, at no extra job.
    seen = Observation()
    node_table.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(session.join(folder, "nodes"))
    node_df = spark.read.schema(node_table.schema).parquet(session.join(folder, "nodes"))
    # Sized by the link count, at least one partition per core; a join with
    # the ranks shuffles the ranks to this partitioning whatever its count.
    parts = max(spark.sparkContext.defaultParallelism, -(-int(counted.get["links"]) // LINKS_PER_PARTITION))
    kept = (
        shares.repartition(parts, "src", "salt")
        .sortWithinPartitions("src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The steps name the kept table through a view that lives as long as the
    # run: a view made per statement would uncache the table when dropped.
    view = f"meridian_links_{uuid.uuid4().hex}"
    kept.createOrReplaceTempView(view)
    return LinkGraph(node_df, kept, int(seen.get["n"]), view)


def initial_ranks(graph: LinkGraph) -> DataFrame:
    """Every node at 1/N."""
    return graph.nodes.select("node", "dangling", "fanout", F.lit(1.0 / graph.n).alias("rank"))


# One step as a single statement: it is analysed once, where a chain of
# DataFrame calls would be analysed call by call on every step. LINKS is the
# kept link table's view, {ranks} the current ranks; MASS is replaced by the
# dangling mass (a parameter, or a scalar subquery over the ranks).
_STEP_SQL = """
SELECT node, dangling, fanout, {rank}{change}
FROM (
    SELECT node, max(fanout) = 0 AS dangling, max(fanout) AS fanout, max(prev) AS prev,
           :teleport + :spread * MASS + :damping * sum(inbound) AS rank
    FROM (
        SELECT s.dst AS node, s.share * r.rank AS inbound, CAST(NULL AS INT) AS fanout, CAST(NULL AS DOUBLE) AS prev
        FROM LINKS s
        JOIN (SELECT node AS src, explode(sequence(0, fanout - 1)) AS salt, rank
              FROM {ranks} WHERE NOT dangling) r
          ON s.src = r.src AND s.salt = r.salt
        UNION ALL
        SELECT node, 0.0D AS inbound, fanout, rank AS prev FROM {ranks}
    )
    GROUP BY node
)
"""
_OWN_MASS = "(SELECT coalesce(sum(rank), 0.0D) FROM {ranks} WHERE dangling)"


def pagerank_step(graph: LinkGraph, ranks: DataFrame, damping: float = 0.85, track_change: bool = False,
                  mass: float | None = None, ahead: float = 0.0) -> DataFrame:
    """One synchronous step from ``ranks`` (``node, dangling, fanout, rank``).

    Contributions ``share * rank`` are unioned with one zero row per node and
    summed by node in a single two-phase aggregation, so nodes without
    in-links keep a row and no second join is needed. D, the dangling mass, is
    ``mass`` when given, else a scalar subquery over ``ranks`` evaluated
    inside the same job. Each source's rank is sent once per salt of its
    links. Gives ``node, dangling, fanout, rank`` (and ``change``, the
    relative move, and ``move`` on request). With ``ahead`` each rank moves on by that many
    times its own move in this step; ``change`` and ``move`` leave that out.
    """
    n = graph.n
    params = {"teleport": (1.0 - damping) / n, "spread": damping / n, "damping": float(damping)}
    if mass is None:
        text = _STEP_SQL.replace("MASS", _OWN_MASS)
    else:
        text = _STEP_SQL.replace("MASS", ":mass")
        params["mass"] = float(mass)
    change = ", CASE WHEN rank = prev THEN 0.0D WHEN rank = 0 THEN 1.0D ELSE abs((rank - prev) / rank) END AS change, rank - prev AS move" if track_change else ""
    moved = "rank"
    if ahead:
        moved = "rank + :ahead * (rank - prev) AS rank"
        params["ahead"] = float(ahead)
    spark = ranks.sparkSession
    text = text.replace("{rank}", moved).replace("{change}", change).replace("LINKS", graph.view)
    return spark.sql(text, args=params, ranks=ranks)


def _step_name(i: int) -> str:
    return f"step_{i:05d}"


def _write_step(ranks: DataFrame, state_dir: str, i: int) -> tuple[DataFrame, dict]:
    """Write one step's ranks; also observe their dangling mass and, if tracked, the change.

    With ``change`` (``|rank - prev| / rank``) the metrics add its maximum and
    ``l1_change``, the sum of ``|rank - prev|`` over all nodes.
    """
    path = session.join(state_dir, f"{_step_name(i)}-{uuid.uuid4().hex[:8]}")
    metrics = [F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("mass")]
    if "change" in ranks.columns:
        metrics.append(F.max("change").alias("change"))
        metrics.append(F.sum(F.col("change") * F.col("rank")).alias("l1_change"))
        # a fixed weight per node: where all moves shrink by one factor, so does this sum, sign included
        metrics.append(F.sum(F.col("move") * F.xxhash64("node") / F.lit(2.0**63)).alias("trend"))
    seen = Observation()
    kept = ranks.observe(seen, *metrics).drop("change", "move")
    kept.write.parquet(path, compression="zstd")
    return ranks.sparkSession.read.schema(kept.schema).parquet(path), seen.get


def _iterate(graph: LinkGraph, ranks: DataFrame, first: int, last: int, damping: float, state_dir: str,
             tolerance: float | None = None, on_step: StepHook | None = None) -> tuple[DataFrame, float]:
    change = float("inf")
    mass = None
    track = tolerance is not None or on_step is not None
    ahead, trend, wait = 0.0, [], 3
    for i in range(first, last + 1):
        step = pagerank_step(graph, ranks, damping, track, mass, ahead)
        ranks, seen = _write_step(step, state_dir, i)
        mass = seen["mass"]
        if on_step is not None:
            on_step(i, seen)
        if tolerance is not None and ahead:
            # only a plain step tells how far the ranks are from the fixed point
            ahead, trend, wait, change = 0.0, [], 2 * wait, float("inf")
        elif tolerance is not None:
            change = seen["change"]
            if change <= tolerance:
                break
            trend.append(seen["trend"])
            ahead = _steps_ahead(trend) if len(trend) >= wait else 0.0
    return ranks, change


def _steps_ahead(trend: list[float]) -> float:
    """How many times the last move all later ones add up to, once moves shrink by a steady factor; else 0.

    ``trend`` has one weighted sum of the moves per step. Steady shrinking means
    that one slow component is left (as between two groups of nodes with few links
    between them), whose later moves form a geometric series. The step map has a
    single fixed point, and jumps come ever further apart, so a wrong guess costs
    steps but never changes the result.
    """
    if not all(trend[-3:]):
        return 0.0
    before, factor = trend[-2] / trend[-3], trend[-1] / trend[-2]
    return factor / (1.0 - factor) if abs(factor - before) < STEADY * (1.0 - abs(factor)) else 0.0


def _run(graph: LinkGraph, ranks: DataFrame, first: int, last: int, damping: float, state_dir: str,
         tolerance: float | None = None, on_step: StepHook | None = None) -> tuple[DataFrame, float]:
    """Iterate, then release the kept link table; the result is read from the written state."""
    try:
        return _iterate(graph, ranks, first, last, damping, state_dir, tolerance, on_step)
    finally:
        graph.release()


def pagerank(nodes: DataFrame, links: DataFrame, iterations: int = 10, damping: float = 0.85,
             state_dir: str | None = None, validate: bool = True, split_links: int = SPLIT_LINKS,
             on_step: StepHook | None = None, stored: bool = False) -> DataFrame:
    """Ranks ``node, rank`` after a fixed number of steps from uniform ranks.

    The ranks after step i are kept as ``<state_dir>/step_<i>-*`` so that
    ``resume_pagerank`` can finish a stopped run. Zero steps give 1/N.
    ``on_step(i, metrics)`` receives each step's observed ``mass`` (dangling
    mass of the new ranks), ``change`` (largest relative move) and
    ``l1_change`` (total absolute move), gathered while the step is written.
    ``stored`` links are pairs with ``w``, read from a table.
    """
    _check_parameters(iterations, damping)
    spark = nodes.sparkSession
    run = session.run_folder(spark, "pagerank")
    state_dir = state_dir or session.join(run, "ranks")
    graph = prepare_graph(nodes, links, session.join(run, "graph"), validate, split_links, stored)
    if graph.n == 0:
        graph.release()
        return spark.createDataFrame([], "node BIGINT, rank DOUBLE")
    ranks, _ = _run(graph, initial_ranks(graph), 1, iterations, damping, state_dir, on_step=on_step)
    return ranks.select("node", "rank")


def pagerank_converged(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                       max_iterations: int = 1000, state_dir: str | None = None,
                       validate: bool = True, split_links: int = SPLIT_LINKS) -> DataFrame:
    """Iterate until no rank moves by more than ``tolerance`` (relative) in a step.

    When only one slow component is left, a step jumps to where it leads
    (``_steps_ahead``), which saves most steps on graphs of loosely linked parts.
    The step map contracts by ``damping``, so the distance to the fixed point
    is at most about ``tolerance * damping / (1 - damping)`` relative. Fails
    if the tolerance is not reached within ``max_iterations``.
    """
    _check_parameters(max_iterations, damping)
    spark = nodes.sparkSession
    run = session.run_folder(spark, "pagerank")
    state_dir = state_dir or session.join(run, "ranks")
    graph = prepare_graph(nodes, links, session.join(run, "graph"), validate, split_links)
    if graph.n == 0:
        graph.release()
        return spark.createDataFrame([], "node BIGINT, rank DOUBLE")
    ranks, change = _run(graph, initial_ranks(graph), 1, max_iterations, damping, state_dir, tolerance)
    if change > tolerance:
        raise RuntimeError(f"PageRank did not converge to {tolerance} in {max_iterations} steps")
    return ranks.select("node", "rank")


def saved_steps(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Completed steps in a state folder: step number -> folder."""
    done: dict[int, str] = {}
    for name in session.list_names(spark, state_dir):
        if name.startswith("step_"):
            path = session.join(state_dir, name)
            if session.is_complete(spark, path):
                done[int(name[5:].split("-")[0])] = path
    return done


def resume_pagerank(nodes: DataFrame, links: DataFrame, state_dir: str, iterations: int = 10,
                    damping: float = 0.85, validate: bool = True, split_links: int = SPLIT_LINKS) -> DataFrame:
    """Finish a stopped run from the last completed step up to ``iterations`` saved in ``state_dir``.

    Saved ranks need ``node, rank``. They are rejected when their node set
    differs from the graph's. New steps are written into the same folder.
    """
    _check_parameters(iterations, damping)
    spark = nodes.sparkSession
    steps = {i: path for i, path in saved_steps(spark, state_dir).items() if i <= iterations}
    if not steps:
        return pagerank(nodes, links, iterations, damping, state_dir, validate, split_links)
    last = max(steps)
    run = session.run_folder(spark, "pagerank")
    graph = prepare_graph(nodes, links, session.join(run, "graph"), validate, split_links)
    saved = spark.read.parquet(steps[last]).select("node", "rank")
    ids = graph.nodes.select("node")
    extra = saved.join(ids, "node", "left_anti")
    missing = ids.join(saved, "node", "left_anti")
    if not extra.isEmpty() or not missing.isEmpty() or saved.count() != graph.n:
        graph.release()
        raise ValueError(f"saved ranks in {steps[last]} do not match the graph's nodes")
    if last >= iterations:
        graph.release()
        return saved
    ranks = graph.nodes.join(saved, "node").select("node", "dangling", "fanout", "rank")
    ranks, _ = _run(graph, ranks, last + 1, iterations, damping, state_dir)
    return ranks.select("node", "rank")
