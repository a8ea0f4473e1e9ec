"""From raw documents to packed training sequences, in five stages.

Each stage reads the table the one before it has written and writes its own.
All but the last keep the columns of ``documents``; a stage's decisions are
carried out before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian import session
from meridian.llm import ngram_join, packing, quality_rules, suffix_dedup, toxicity
from meridian.llm.batches import stored
from meridian.llm.queries import vocabulary


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(session.table(sf_dir, "labels"))
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, labels))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, spark.read.parquet(session.table(sf_dir, "labels"))))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = ngram_join.join(spark, docs)
    kept = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    kept = kept.filter(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id", "rows")
    same = lambda ids: docs.doc_id.eqNullSafe(ids.doc_id)
    once, again = kept.filter("rows = 1"), kept.filter("rows > 1")
    # rows that repeat id and text are one document; only those of repeated ids are moved to find them
    repeated = docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(once, same(once), "left_semi").unionByName(repeated)


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows the text."""
    cut = suffix_dedup.remove_repeats(spark, docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("_kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return packing.pack(spark, docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality),
    ("toxicity", clean),
    ("near copies", distinct),
    ("repeated passages", unrepeated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = session.run_folder(spark, "corpus")
    docs = spark.read.parquet(session.table(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stored(spark, stage(spark, docs, sf_dir), folder, f"{number}-{name.replace(' ', '-')}")
    return docs
