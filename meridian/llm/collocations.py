"""Phrases whose words keep each other's company: count them, score them, drop parts of longer ones.

Texts are cut into pieces at punctuation and line breaks, and pieces into words.
Every phrase of up to ``longest`` words inside a piece is counted, separately
per language. A phrase that occurs ``least`` times or more is a candidate.

Counts form one sorted stream of (language, phrase, count). The candidates are
put in order of their first part and merged with that stream for the left
counts, then in order of their last part for the right counts, and once more
in order of the phrases that longer candidates hold for the extension counts.
These are sort-merge joins: nothing is held in hash tables, and Spark spills
and splits them as it does any sort.

Counting moves no text row by row. Each slice of texts numbers its words, and
sends every group its share of the distinct phrases as packed word numbers, so
a phrase that all texts repeat costs one entry a slice.

Null and empty texts hold no phrase, and a null language counts as ``und``. An
empty table gives an empty result. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import slices, stored
from meridian.llm.hashing import SpanHasher, mix
from meridian.llm.packs import numbered, pack_numbers, unpack_numbers

WORD, BLANK, BREAK = range(3)

#: Text that one slice numbers, and text whose phrases meet in one group.
TEXT_BYTES, GROUP_BYTES = 8 << 20, 16 << 20

#: Parts in which a language's candidates are ranked before the best of each part meet.
PARTS = 64

_KIND = bytes(BLANK if c in b" \t" else BREAK if c in b".,;:!?\n\v\f\r" else WORD for c in range(256))
_LOWER = bytes(range(256)).lower()


def longer(numbers: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Numbers of phrases that are one word longer, equal where both the phrase and the word are."""
    return pa.array(numbers << 32 | word).dictionary_encode().indices.to_numpy().astype(np.int64)


def totals(numbers: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(place, total) for each distinct number: where it stands, and its summed count."""
    total = np.bincount(numbers, counts).astype(np.int64)
    place = np.zeros(len(total), np.int64)
    place[numbers] = np.arange(len(numbers))
    found = np.flatnonzero(total)
    return place[found], total[found]


def slice_phrases(texts: list[bytes], longest: int, groups: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(group, words, numbers) for the phrases that go to ``group``.

    ``words`` holds the distinct words, a blank after each. ``numbers`` packs how
    many phrases of each size there are, and then for each size one array per
    word of its phrases and one of their counts.
    """
    joined = b"\n".join([*texts, b""]).translate(_LOWER)
    data, kind = (np.frombuffer(t, np.uint8) for t in (joined, joined.translate(_KIND)))
    edge = np.flatnonzero(np.diff(kind == WORD, prepend=False))  # texts end with a break, so edges come in pairs
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), start)
    word, words = numbered(data[kind == WORD], np.cumsum(end - start))
    bounds = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    hashed = SpanHasher(np.frombuffer(words.buffers()[2], np.uint8))(bounds[:-1], bounds[1:])
    numbers, sizes = word, []
    for size in range(1, min(longest, len(word)) + 1):
        many = len(word) - size + 1
        if size > 1:
            numbers = longer(numbers[:many], word[size - 1 :])
        at = np.flatnonzero(piece[:many] == piece[size - 1 :])
        place, count = totals(numbers[at]) if len(at) else (at, at)
        columns = [word[at[place] + k] for k in range(size)]
        key = np.full(len(place), size, np.uint64)
        for column in columns:
            key = mix(key + hashed[column])
        group = (key % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group.astype(np.uint16) if groups < 65536 else group, kind="stable")
        sizes.append([c[order] for c in (group, *columns, count)])
    # number the words of each group from 0
    owner = np.concatenate([group for group, *columns, _ in sizes for _ in columns])
    pair = pa.array(owner * len(words) + np.concatenate([c for _, *columns, _ in sizes for c in columns])).dictionary_encode()
    used = pair.dictionary.to_numpy()
    order = np.argsort(used // len(words), kind="stable")
    present, first = np.unique(used[order] // len(words), return_index=True)
    local = np.zeros(len(used), np.int64)
    local[order] = np.arange(len(used)) - np.repeat(first, np.diff(np.append(first, len(used))))
    local = np.split(local[pair.indices.to_numpy()], np.cumsum([len(g) for g, *columns, _ in sizes for _ in columns])[:-1])
    blank = pa.scalar(b" ", pa.large_binary())
    text = pc.binary_join_element_wise(words.take(pa.array(used[order] % len(words))), pa.scalar(b"", pa.large_binary()), blank)
    ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
    content = text.buffers()[2].to_pybytes()
    columns = []
    for group, *own, count in sizes:
        cuts = np.searchsorted(group, np.append(present, groups))
        columns.append(([local.pop(0) for _ in own] + [count], cuts))
    zipped = zstandard.ZstdCompressor(level=1)
    for i, (number, a, b) in enumerate(zip(present.tolist(), ends[first], ends[np.append(first[1:], len(used))])):
        parts = [c[cuts[i] : cuts[i + 1]] for own, cuts in columns for c in own]
        many = [cuts[i + 1] - cuts[i] for _, cuts in columns] + [0] * (longest - len(columns))
        yield number, zipped.compress(content[a:b]), pack_numbers(np.concatenate([many, *parts]))


def merge_phrases(words: list[bytes], numbers: list[bytes], longest: int) -> Iterator[tuple[int, list[pa.Array], np.ndarray]]:
    """(size, words of the phrases, totals) over all packs of one group and language."""
    unzip = zstandard.ZstdDecompressor()
    lists = [unzip.decompress(w) for w in words]
    data = np.frombuffer(b"".join(lists), np.uint8)
    end = np.flatnonzero(data == 32)
    word, distinct = numbered(data[data != 32], end - np.arange(len(end)))
    before = np.append(0, np.searchsorted(end, np.cumsum([len(t) for t in lists])))
    packs = [unpack_numbers(n) for n in numbers]
    at = [longest] * len(packs)
    for size in range(1, longest + 1):
        found = []
        for i, pack in enumerate(packs):
            many = int(pack[size - 1])
            own = pack[at[i] : at[i] + many * (size + 1)].reshape(size + 1, many)
            found.append(np.vstack([word[own[:-1] + before[i]], own[-1:]]))
            at[i] += many * (size + 1)
        *columns, count = np.hstack(found)
        if len(count):
            phrase = columns[0]
            for column in columns[1:]:
                phrase = longer(phrase, column)
            place, total = totals(phrase, count)
            yield size, [distinct.take(pa.array(c[place])) for c in columns], total


_COUNTS = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("size", T.IntegerType()),
    T.StructField("phrase", T.StringType()), T.StructField("n", T.LongType()),
])


def phrase_counts(
    docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """lang, size, phrase, n for every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Rows of size 0 share out the number of words of their language.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    groups = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    packed = T.StructType([
        T.StructField("group", T.IntegerType()), T.StructField("lang", T.StringType()),
        T.StructField("words", T.BinaryType()), T.StructField("numbers", T.BinaryType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                for lang in part.column(0).unique():
                    own = part.column(1).filter(pc.equal(part.column(0), lang)).to_pylist()
                    rows = list(slice_phrases([t for t in own if t], longest, groups))
                    for start in range(0, len(rows), 1000):
                        group, words, numbers = zip(*rows[start : start + 1000])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(group, pa.int32()), pa.array([lang.as_py()] * len(group), pa.string()),
                            pa.array(words, pa.binary()), pa.array(numbers, pa.binary()),
                        ], names=packed.names)

    def merge(table: pa.Table) -> pa.Table:
        found, blank = [], pa.scalar(b" ", pa.large_binary())
        for lang in table["lang"].unique():
            packs = table.filter(pc.equal(table["lang"], lang))
            for size, words, total in merge_phrases(packs["words"].to_pylist(), packs["numbers"].to_pylist(), longest):
                often = np.flatnonzero(total >= least)
                phrase = pc.binary_join_element_wise(*(w.take(pa.array(often)) for w in words), blank).cast(pa.large_string()).to_pylist()
                sizes, n = [size] * len(often), total[often]
                if size == 1:
                    sizes, phrase, n = [*sizes, 0], [*phrase, ""], np.append(n, total.sum())
                found.append(pa.table([
                    pa.array([lang.as_py()] * len(n), pa.string()), pa.array(sizes, pa.int32()), pa.array(phrase, pa.string()), pa.array(n)
                ], names=_COUNTS.names))
        return pa.concat_tables(found)

    return texts.mapInArrow(cut, packed).groupBy("group").applyInArrow(merge, _COUNTS)


def _words(first: str, size: str) -> str:
    return f"array_join(slice(words, {first}, {size}), ' ')"


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    top: int = 2000,
    covered: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores
    lowest (the earliest of equals), ``n`` all words of the language; the score is
    floor(1000000 a a / (l r)). A candidate inside a longer one that occurs at
    least ``covered`` percent as often is dropped. Ties go by ``a``, then phrase.
    """
    folder = session.run_folder(spark, "collocations")
    counts = stored(spark, phrase_counts(docs, longest, least, text_col, lang_col), folder, "counts")
    candidates = counts.filter("size > 1").select("lang", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    # the stream of counts, merged with the candidates in order of their first part, then of their last
    cuts = candidates.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).selectExpr(
        "lang", "a", f"{_words('1', 'size')} AS phrase", "cut",
        f"{_words('1', 'cut')} AS left_part", f"{_words('cut + 1', 'size - cut')} AS right_part",
    )
    left = counts.filter("size > 0").select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l"))
    right = left.withColumnsRenamed({"left_part": "right_part", "l": "r"})
    scored = (
        cuts.join(left.hint("merge"), ["lang", "left_part"]).join(right.hint("merge"), ["lang", "right_part"])
        .withColumn("score", F.expr(
            "(CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))))"
            " DIV (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))"
        ))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    # how often the most frequent longer candidate around each phrase occurs
    around = (
        candidates.filter("size > 2")
        .withColumn("inner_size", F.explode(F.expr("sequence(2, size - 1)")))
        .withColumn("first", F.explode(F.expr("sequence(1, size - inner_size + 1)")))
        .groupBy("lang", F.expr(_words("first", "inner_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)
    )
    # the best of each part of a language first, so that no task ranks a whole language
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    ranked = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = ranked.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    words = counts.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
