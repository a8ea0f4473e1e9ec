"""Find paragraphs, and passages of long paragraphs, that repeat in other documents, exactly or nearly.

Paragraphs are lines with ``min_words`` words or more, going by their blanks, or
with ``min_chars`` characters, as scripts without blanks have. Each distinct paragraph gets
a MinHash signature over its word shingles, cut into bands; the number of bands
is the smallest that finds a pair at the threshold with the wanted probability.
Paragraphs that share a band are joined, clusters of joined paragraphs are
compared by exact Jaccard similarity, and the components of similar paragraphs
decide: the first occurrence stays, by document and place, and occurrences in
other documents are reported for removal. Repeats inside one document stay.

Paragraphs that stay may still share a passage. Runs of ``RUN`` words are taken
from them, at places that the words themselves decide, and go through the same
steps. Any ``PASSAGE`` consecutive words hold at least one run, and equal passages
hold equal runs, so each copied passage of that length is found. Runs may overlap.
A character of a script without blanks counts as a word there.

Null and empty texts have no paragraphs. Null ids come after all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import map_texts, slices, stored
from meridian.llm.hashing import SpanHasher, mix
from meridian.llm.ngram_join import _BLANK, _FACTOR, _LOWER, set_ids, shingles, similar_sets

#: MinHash values in a band: unrelated paragraphs hardly ever agree on three.
ROWS = 3

#: Words in a run, in a passage that is sure to hold one, and in the string whose hash decides where runs start.
RUN, PASSAGE, GRAM = 20, 50, 4

#: First two UTF-8 bytes of characters in scripts without blanks: Thai, Lao, Burmese, Khmer, kana and Han.
_ALONE = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)):
    _ALONE[_first : _last + 1] = True


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """How many bands find a pair of this similarity with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_hashes(sets: list[np.ndarray], bands: int, rows: int = ROWS) -> np.ndarray:
    """(sets, bands): one hash per band of each non-empty set's MinHash signature."""
    grams = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.tile(mix(np.arange(1, bands + 1, dtype=np.uint64)), (len(sets), 1))
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for i, factor in enumerate(factors):
        # the high bits of a product depend on all bits of the n-gram, so its order is as good as random
        out[:, i // rows] = mix(out[:, i // rows] ^ np.minimum.reduceat(grams * factor, starts))
    return out


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text number, start, end, characters before it) of the runs in each text of ``PASSAGE`` words or more, in bytes."""
    data = _LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    solid = ~_BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | np.append(_ALONE[data[1:-1].astype(np.uint16) << 8 | data[2:]], False)
    ends = solid[:-1] & (~solid[1:] | begins[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(first, start, side="right") - 1
    whole = np.flatnonzero(text[: max(0, len(text) - PASSAGE + 1)] == text[PASSAGE - 1 :])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 4
    word = SpanHasher(data)(start, end)
    grams = np.zeros(len(word) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * _FACTOR + word[i : i + len(grams)]
    # a run starts at the smallest hash of each passage, the leftmost on ties: the place rides along in the low bits
    bits = np.uint64(len(grams).bit_length())
    low, span, wide = mix(grams) >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1, PASSAGE - RUN + 1
    while 2 * span <= wide:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[: len(low) - wide + span], low[wide - span :])
    at = np.unique(low[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text, start, end = text[at], start[at], end[at + RUN - 1]
    chars = np.cumsum((data & 0xC0) != 0x80)
    return text, start - first[text], end - first[text], chars[start] - chars[first[text]]


def cut_runs(texts: DataFrame) -> DataFrame:
    """line_id, start, n_chars (both in characters), text_id and text of every run; ``texts`` has doc_id and text."""
    schema = "line_id long, start int, n_chars int, text string"

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 1):
                lines = part.column(1).to_pylist()
                text, start, end, before = runs(lines)
                pieces = [lines[t][a:b].decode() for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(before.astype(np.int32)), pa.array([len(p) for p in pieces], pa.int32()), pa.array(pieces, pa.string())],
                    names=["line_id", "start", "n_chars", "text"],
                )

    found = texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)
    return found.select("line_id", "start", "n_chars", F.xxhash64("text").alias("text_id"), "text")


def repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, percent: int = 80, recall: float = 0.999, min_words: int = 10, words: int = 5, min_chars: int = 60
) -> DataFrame:
    """doc_id, paragraph (line number from 0), n_chars, kept_doc_id, kept_paragraph and start of each removal.

    ``start`` counts characters from the beginning of the line: null where the whole paragraph goes.
    """
    folder = session.run_folder(spark, "paragraphs")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    blanks = F.octet_length("text") - F.octet_length(F.replace(F.replace("text", F.lit(" ")), F.lit("\t")))
    long = lines.filter((blanks >= min_words - 1) | (F.length("text") >= min_chars))
    places = long.select(
        "doc_id", "paragraph", F.lit(None).cast("int").alias("start"), F.length("text").alias("n_chars"), F.xxhash64("text").alias("text_id")
    )
    placed = stored(spark, places, folder, "places")
    # from here on, each distinct paragraph counts once, however often it is copied
    texts = stored(spark, long.select(F.xxhash64("text").alias("doc_id"), "text").dropDuplicates(["doc_id"]), folder, "texts")
    whole = stored(spark, _repeats(spark, placed, texts, percent, recall, words), folder, "whole")

    gone = whole.select(F.col("doc_id").alias("d"), F.col("paragraph").alias("p"), F.col("text_id").alias("t"))
    same = placed.doc_id.eqNullSafe(gone.d) & (placed.paragraph == gone.p) & (placed.text_id == gone.t)
    stay = placed.join(gone, same, "left_anti").select("doc_id", "paragraph", F.col("text_id").alias("line_id"))
    inside = stay.join(cut_runs(texts).drop("text"), "line_id").select(placed.columns)
    pieces = cut_runs(texts).select(F.col("text_id").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    part = _repeats(spark, stored(spark, inside, folder, "run-places"), stored(spark, pieces, folder, "run-texts"), percent, recall, words)
    return whole.unionByName(part).select("doc_id", "paragraph", "n_chars", "kept_doc_id", "kept_paragraph", "start")


def _repeats(spark: SparkSession, placed: DataFrame, texts: DataFrame, percent: int, recall: float, words: int) -> DataFrame:
    """The rows of ``placed`` whose text an earlier document has, with kept_doc_id and kept_paragraph.

    ``placed``: doc_id, paragraph, start, n_chars, text_id; ``texts``: doc_id (a text's id) and text, each once.
    """
    folder = session.run_folder(spark, "repeats")

    def measure():
        def run(batch):
            sets = shingles([t or b"" for t in batch], words)
            return [[len(s) for s in sets], set_ids(sets)]

        return run

    measured = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())])
    sets = stored(spark, map_texts(texts, measure, measured), folder, "sets")
    bands = bands_for(percent / 100, recall)
    roots = similar_sets(spark, texts, sets, percent, words, lambda sets: list(band_hashes(sets, bands)))
    group = sets.join(roots, sets.set_id == roots.node, "left").select(
        F.col("doc_id").alias("text_id"), F.coalesce("root", "set_id").alias("group")
    )
    grouped = placed.join(group, "text_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "paragraph", "start")
    first = grouped.groupBy("group").agg(F.min(order).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    return (
        grouped.join(first, "group")
        .filter(~F.col("doc_id").eqNullSafe(F.col("kept.doc_id")))
        .select(*placed.columns, F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"))
    )
