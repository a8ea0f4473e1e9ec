"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are encoded, ended with an end token and, if longer than a sequence,
cut into full pieces after a shorter first one. Only how many pieces have each
length matters for the packing, and that is at most one number per length. Over
this histogram a configuration linear program (how often to use each way of
filling a sequence) is solved by multiplicative weights: lengths that are not
covered yet gain weight, and a knapsack recursion finds the most valuable
filling. Its solution is rounded down, what is left is solved again, and the
last few pieces are placed by best fit. Pieces then look up their place by their
rank among the pieces of their length.

Null and empty texts become one piece that holds the end token alone. An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import map_texts, stored
from meridian.llm.units import library_encoder

#: Knapsack rounds of each solution of the linear program, and how often what is left is solved again.
ROUNDS, REPEATS = 100, 2


def pieces(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 for each piece of at most ``capacity`` tokens."""
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("length", longs), T.StructField("ids_crc32", longs)])

    def make():
        encoder = library_encoder(vocabulary)

        def measure(texts):
            ids, ends = encoder([t or b"" for t in texts])
            lengths, sums, start = [], [], 0
            for end in ends:
                own = np.append(ids[start:end], end_id).astype("<u4").tobytes()
                first = (len(own) // 4 - 1) % capacity + 1
                cuts = [0, *range(4 * first, len(own) + 1, 4 * capacity)]
                lengths.append([(b - a) // 4 for a, b in zip(cuts, cuts[1:])])
                sums.append([zlib.crc32(own[a:b]) for a, b in zip(cuts, cuts[1:])])
                start = end
            return [lengths, sums]

        return measure

    each = map_texts(docs, make, schema).select("doc_id", "length", F.posexplode("ids_crc32").alias("piece", "ids_crc32"))
    before = F.when(F.col("piece") == 0, 0).otherwise(F.col("length")[0] + (F.col("piece") - 1) * capacity)
    return each.select("doc_id", "piece", before.cast("long").alias("start"), F.col("length")[F.col("piece")].alias("length"), "ids_crc32")


def pack(spark: SparkSession, docs: DataFrame, vocabulary: bytes, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Each piece of ``pieces`` with its sequence_id and its offset there; sequences have no gaps."""
    folder = session.run_folder(spark, "packing")
    cut = stored(spark, pieces(docs, vocabulary, end_id, capacity).withColumn("task", F.spark_partition_id()), folder, "pieces")
    # rank within a length: by task first, so that a common length is numbered by many tasks
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    tasks = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(tasks), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "task").orderBy("doc_id", "piece")
    ranked = cut.withColumn("rank", F.row_number().over(own)).join(before, ["length", "task"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before") - 1).alias("rank"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    places = _places(fill(histogram, capacity))
    schema = T.StructType([*ranked.schema][:-1] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sequence, offset = places
        for batch in batches:
            wanted = batch.column(3).to_numpy() << 40 | batch.column(5).to_numpy()
            at = np.searchsorted(key, wanted, side="right") - 1
            new = [sequence[at] + wanted - key[at], offset[at]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, new)], names=schema.names)

    return ranked.mapInArrow(place, schema)


def fill(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (lengths from long to short) and how many sequences get each; they use every piece once."""
    left, used = histogram.copy(), Counter()
    for _ in range(REPEATS):
        if not left.any():
            break
        for filling, share in _solve(left, capacity).items():
            lengths = np.array(list(Counter(filling).items()))
            times = int(min(share, (left[lengths[:, 0]] // lengths[:, 1]).min()))
            if times > 0:
                left[lengths[:, 0]] -= times * lengths[:, 1]
                used[filling] += times
    for filling, times in _best_fit(left, capacity):
        used[filling] += times
    return list(used.items())


def _solve(wanted: np.ndarray, capacity: int) -> Counter:
    """Fillings with fractional use that together cover about what is wanted."""
    lengths = np.flatnonzero(wanted)
    need = wanted[lengths].astype(float)
    step = max(1.0, (lengths * need).sum() / capacity / ROUNDS)
    # A piece is worth its length times a factor, which shrinks as its length gets covered. The factors
    # differ by less than one token in a sequence, so that a fuller sequence is always worth more.
    weight = lengths * (1 + lengths / capacity**2 / 4)
    covered, use = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        weight[covered >= need] = 0
        if not weight.any():
            break
        filling = _knapsack(lengths, weight, capacity)
        which, many = np.unique(np.searchsorted(lengths, filling), return_counts=True)
        times = max(1.0, min(step, ((need - covered)[which] // many).min()))
        covered[which] += times * many
        weight[which] *= np.exp(-times * many / need[which] / capacity / 4)
        use[tuple(filling)] += times
    return use


def _knapsack(lengths: np.ndarray, value: np.ndarray, capacity: int) -> list[int]:
    """The most valuable multiset of lengths that fits, from long to short."""
    worth = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fits[room]:
            options = worth[room - lengths[: fits[room]]] + value[: fits[room]]
            best = options.argmax()
            if options[best] > worth[room]:
                worth[room], taken[room] = options[best], best
    filling, room = [], capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            filling.append(int(lengths[taken[room]]))
            room -= filling[-1]
    return sorted(filling, reverse=True)


def _best_fit(left: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fill sequences with the longest piece left and then, again and again, the longest that still fits.

    A filling is repeated while its pieces last, so the work depends on the number of lengths only.
    """
    left = left.copy()
    while left.any():
        filling, rest, room = [], left.copy(), capacity
        while room > 0 and (able := np.flatnonzero(rest[: room + 1])).size:
            filling.append(int(able[-1]))
            rest[able[-1]] -= 1
            room -= int(able[-1])
        lengths, many = np.unique(filling, return_counts=True)
        times = int((left[lengths] // many).min())
        left[lengths] -= times * many
        yield tuple(filling), times


def _places(fillings: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, sequence, offset): from ``key`` = length << 40 | rank on, ranks go to successive sequences at one offset."""
    rows, given, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length in filling:
            rows.append((length << 40 | given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
