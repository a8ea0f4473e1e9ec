"""Jobs over the ``documents`` table and its companions, one function per job, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (
    byte_bpe, collocations, fingerprints, licenses, ngram_join, packing, paragraph_dedup, quality_rules, secrets,
    suffix_dedup, token_alignment, token_counts, toxicity,
)
from meridian.session import table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, name))


def vocabulary(name: str) -> bytes:
    """Content of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, fitted on the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    return quality_rules.quality_report(docs, quality_rules.fit_rules(docs, _read(spark, data_dir, "labels")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that two encoders can be compared by."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    back = byte_bpe.encode(_read(spark, data_dir, "documents"), ranks, with_content=True)
    return back.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents, with its place and similarity."""
    return licenses.scan(_read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of learning to measure it by."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece of each document goes."""
    return packing.pack(spark, _read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of its document's tokens each line of text accounts for."""
    return token_counts.section_tokens(_read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    kept = suffix_dedup.remove_repeats(spark, _read(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("_removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return kept.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("_removed").cast("long").alias("n_spans"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of similar five-word shingles connect."""
    return ngram_join.join(spark, _read(spark, data_dir, "documents"))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that an earlier document already has, exactly or nearly, each with the one that is kept."""
    return paragraph_dedup.repeated_paragraphs(spark, _read(spark, data_dir, "documents"))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_likeness(spark, _read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents by kind and place, those of known forms also counted and digested apart."""
    docs = _read(spark, data_dir, "documents")
    found = secrets.find(docs, secrets.fit(secrets.count_samples(docs)))
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.withColumn("known", F.expr("filter(secrets, s -> s.kind != 'random')")).select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(known, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(F.expr(written.format("known")), 256).alias("base_sha256"),
        F.expr(written.format("secrets")).alias("spans"),
    )


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words per language whose words go together most."""
    return collocations.collocations(spark, _read(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model correspond in every document."""
    docs = _read(spark, data_dir, "documents")
    return token_alignment.align(spark, docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
