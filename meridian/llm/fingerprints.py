"""I-Match fingerprints that survive edits, made of built-in DataFrame functions alone.

Only terms of middling document frequency say what a document is about: common
words are everywhere and the rarest are often noise. The lexicon holds the terms
within such a band. It is split into random subsets, and the sorted distinct
terms that a document has in a subset are hashed together. An edit changes the
hashes of the subsets it touches and leaves the others.

How many terms a subset should hold depends on the document's length, so there
are several levels, each with a quarter of the terms of the one before. Two
fingerprints are as alike as the share of equal subsets at the best level.

Null texts count as empty. Texts without lexicon terms have an empty fingerprint,
which is like no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian import session
from meridian.llm.batches import free_shuffles, stored

#: Subsets per level, levels, and how many subsets with terms a level needs to be compared.
SUBSETS, LEVELS, LEAST = 16, 5, 4


def with_terms(texts: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and term: one row for each distinct lower-case word of the column text, as its hash."""
    words = F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[\x09-\x0D ]+")
    return texts.select(*key, F.explode(F.array_distinct(words)).alias("word")).select(*key, F.xxhash64("word").alias("term"))


def lexicon(docs: DataFrame, least: float = 0.0005, most: float = 0.1) -> DataFrame:
    """Terms (column term) that at least two documents and a share from ``least`` to ``most`` of all hold.

    There are at most as many as an average document has terms, divided by
    ``least``, however large the corpus; that bounds the broadcast below.
    """
    total = docs.count()
    counts = with_terms(docs, []).groupBy("term").count()
    return counts.filter(F.col("count").between(max(2, least * total), max(2, most * total))).select("term")


def fingerprint(texts: DataFrame, key: list[str], words: DataFrame) -> DataFrame:
    """``key``, level, subset and print: the hash of the sorted terms that a text has in each subset of the lexicon."""
    # the low bits choose a term's subset, the next ones how many levels it takes part in
    levels = " + ".join(["1"] + [f"int(pmod(shiftright(term, 8), {4**n}) = 0)" for n in range(1, LEVELS)])
    chosen = with_terms(texts, key).join(F.broadcast(words), "term").select(
        *key, "term", F.expr(f"pmod(term, {SUBSETS})").cast("int").alias("subset"), F.expr(f"explode(sequence(1, {levels}))").alias("level")
    )
    return chosen.groupBy(*key, "level", "subset").agg(F.hash(F.sort_array(F.collect_list("term"))).alias("print"))


def gathered(prints: DataFrame) -> DataFrame:
    """doc_id, own and edited: the two fingerprints of a document as arrays, in one row.

    An element is a 64-bit number: level, subset (8 bits) and print (32 bits).
    """
    part = F.expr("shiftleft(bigint(level), 40) | shiftleft(bigint(subset), 32) | (bigint(print) & 4294967295)")
    return prints.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("changed"), part)).alias("own"), F.collect_list(F.when(F.col("changed"), part)).alias("edited")
    )


def with_likeness(rows: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """``rows`` with the column ``name``: the share of equal subsets, at the best level, of the fingerprints ``a`` and ``b``."""
    places = F.array_union(*(F.transform(c, lambda part: F.shiftright(part, 32)) for c in (a, b)))
    rows = rows.withColumns({
        "_known": F.transform(places, lambda place: F.shiftright(place, 8)),
        "_same": F.transform(F.array_intersect(a, b), lambda part: F.shiftright(part, 40)),
    })
    shares = []
    for n in range(1, LEVELS + 1):
        known, same = (F.size(F.filter(c, lambda level: level == n)) for c in ("_known", "_same"))
        shares.append(F.when(known >= (LEAST if n > 1 else 1), same / known).otherwise(0.0))
    return rows.withColumn(name, F.greatest(*shares)).drop("_known", "_same")


def written(fingerprint: str) -> Column:
    """A fingerprint as text: level.subset:print of each part, in order."""
    parts = F.expr(f"transform({fingerprint}, p -> format_string('%d.%d:%08x', shiftright(p, 40), shiftright(p, 32) & 255, p & 4294967295))")
    return F.concat_ws(" ", F.sort_array(parts))


def successors(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and next_id, the next larger id; after the largest comes the smallest. Sorted by ranges, not in one task."""
    ids = docs.select("doc_id").filter("doc_id is not null").distinct()
    part = stored(spark, ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), folder, "order")
    within = part.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    # one row per range, so a single window is enough for these
    ranges = part.groupBy("part").agg(F.min("doc_id").alias("first")).withColumn("all", F.lit(0))
    whole = Window.partitionBy("all").orderBy("part")
    after = ranges.select("part", F.coalesce(F.lead("first").over(whole), F.min("first").over(Window.partitionBy("all"))).alias("after"))
    return within.join(F.broadcast(after), "part").select("doc_id", F.coalesce("next_id", "after").alias("next_id"))


def edited_likeness(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited document from an unrelated one.

    The edited text has its last quarter replaced by the beginning of the next
    document's text. Result: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Rows with the same id count as one document, the
    one with the smallest text; rows without an id are left out.
    """
    folder = session.run_folder(spark, "fingerprints")
    docs = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    single = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    if not single.isEmpty():
        docs = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    words = stored(spark, lexicon(docs), folder, "lexicon")
    order = stored(spark, successors(spark, docs, folder), folder, "successors")
    sizes = docs.select("doc_id", F.floor(F.length("text") / 4).cast("int").alias("quarter")).join(order, "doc_id")
    # both joins find texts by doc_id, so Spark shuffles the texts once for the two
    before = sizes.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "quarter")
    heads = docs.join(before, "doc_id").select(F.col("before").alias("doc_id"), F.expr("substring(text, 1, quarter)").alias("head"))
    edited = docs.join(heads, "doc_id").withColumn(
        "edited", F.expr("concat(substring(text, 1, length(text) - int(floor(length(text) / 4))), head)")
    ).drop("head")
    digests = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    digests = stored(spark, digests, folder, "digests")
    free_shuffles(spark)
    both = edited.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text"))
    )).alias("x")).select("doc_id", "x.*")
    # texts are dealt by doc_id already, so a document's prints are gathered where they are made
    prints = stored(spark, gathered(fingerprint(both, ["doc_id", "changed"], words)), folder, "prints")
    free_shuffles(spark)
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next")).join(order, "next_id").drop("next_id")
    rows = digests.join(prints, "doc_id", "left").join(after, "doc_id", "left")
    none = F.array().cast("array<bigint>")
    rows = rows.withColumns({c: F.coalesce(c, none) for c in ("own", "edited", "next")})
    rows = with_likeness(with_likeness(rows, "near_edited", "own", "edited"), "near_next", "own", "next")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", written("own").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )
