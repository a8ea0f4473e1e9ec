"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. Documents with equal sets count as one. Then:

1. Count the n-grams of each set that stand in other sets too. Similar sets share
   most of theirs, so all others are settled: usually nine in ten.
2. Hash the n-grams of a remaining set into groups. Similar sets differ in so few
   n-grams that, with one group more than that, some group holds the same n-grams
   in both. Sets that share a whole group are candidates; no similar pair is missed.
   The number of groups depends on a size range that both sets can tell.
3. Candidates form clusters. Within a cluster, each set is a point: its counts in
   a fixed number of groups. The points are packed into an R-tree; the overlap of
   two boxes, and of two points, is at most the sum over the groups of the
   smaller count, which rules out most pairs.
4. Pairs that remain are compared exactly, unless they are connected already.

Large clusters, such as very many edited copies of one text, are split by size of
set into blocks. Neighbouring blocks are compared first. Then only sets outside
the largest group found are compared with the other blocks, so the work grows with
the cluster and not with its square. Null texts, empty texts and texts without
words have an empty set and link with nothing. Ids may be null or repeated: rows
then link by their texts all the same, rows with one id are one node, and a group
of null ids only has a null component.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import free_shuffles, map_texts, slices, stored
from meridian.llm.components import components
from meridian.llm.hashing import SpanHasher, mix

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Coordinates of the count vectors, points in a leaf, and n-grams in a block of sets.
GROUPS, LEAF, BLOCK = 64, 32, 1_000_000

#: N-grams or signatures that meet in one task.
TALLY = 4_000_000

#: Text whose hashes are dealt together: larger than a slice, so that fewer rows are shuffled.
DEAL_BYTES = 4 << 20

#: Bits that mark rows whose texts are compared: 16 MB.
MARKS = 2**27

#: Sets in a cluster beyond which boxes overlap too much to rule out most pairs.
MANY = 500

#: Ratio of successive size ranges.
RANGE = 1.3


def shingles(texts: list[bytes], words: int = 5) -> list[np.ndarray]:
    """The distinct hashed n-grams of each text, sorted; a shorter text is one n-gram as a whole."""
    data = _LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    blank = _BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    word = SpanHasher(data)(start, end)
    stops = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        grams = grams * _FACTOR + word[i : i + len(grams)]
    grams = mix(grams)
    first = np.append(0, stops[:-1])
    for a, b in zip(first.tolist(), stops.tolist()):
        if b - a > words:
            grams[a : b - words + 1].sort()
    # of each text's sorted n-grams keep the first of its kind, and none that runs into the next text
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    new[first[first < len(grams)]] = True
    new &= np.arange(len(grams)) + words <= np.repeat(stops, stops - first)[: len(grams)]
    place = np.append(0, np.cumsum(new))
    kept, sets, a = grams[new], [], 0
    for b in stops.tolist():
        if b - a >= words:
            sets.append(kept[place[a] : place[b - words + 1]])
        elif b > a:
            whole = b - a
            for w in word[a:b].tolist():
                whole = (whole * int(_FACTOR) + w) % 2**64
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        a = b
    return sets


def batch_shingles(texts: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """``shingles`` of the first column, a slice at a time, which bounds the memory for it."""
    return [s for part in slices(texts, 0) for s in shingles([t or b"" for t in part.column(0).to_pylist()], words)]


def set_id(grams: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(set_ids([grams])[0])


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """``set_id`` of many sets at once."""
    size = np.array([len(s) for s in sets], np.uint64)
    ends = np.cumsum(size).astype(np.int64)
    sums = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets)))) if sets else np.zeros(1, np.uint64)
    return mix(sums[ends] - sums[ends - size.astype(np.int64)] + size).view(np.int64)


def size_ranges(size: int, percent: int) -> list[tuple[int, int]]:
    """(number, largest size) of the ranges in which a set can meet a set of its size or larger."""
    found, low = [], 1
    for number in count():
        high = max(low, int(low * RANGE))
        if low * percent > size * 100:
            return found
        if high >= size:
            found.append((number, high))
        low = high + 1


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole groups of the set; two similar, different sets have one in common."""
    found, size = [], len(grams)
    for number, largest in size_ranges(size, percent):
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if not differ:
            continue  # such small sets are similar only if they are equal
        spare = 2 + differ // 10
        groups = differ + 1 + spare
        for level in count():
            own = mix(grams + np.uint64((level + 1) * int(_FACTOR) % 2**64))
            group = ((own >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(groups, np.uint64)
            np.add.at(sums, group, own)
            full = np.flatnonzero(np.bincount(group, minlength=groups))
            found.append(mix(sums[full] + mix(full.astype(np.uint64) + np.uint64(number << 40 | level << 32))))
            # groups that are empty in both sets say nothing; with too many of them both sets deal anew
            if groups - len(full) <= spare:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _dealt(
    docs: DataFrame, words: int, parts: int, kinds: dict[str, type], hash_sets: Callable[[list[np.ndarray]], list[np.ndarray]], known: bool = False
) -> DataFrame:
    """Hashes of the sets of ``docs``, dealt to ``parts`` by value: one row for each slice of texts and part.

    ``high`` and ``low`` are six bytes of each hash, besides the part it goes to; ``id`` and ``many`` say
    whose they are. With ``known``, only two holders of a hash that several sets of a slice have are sent:
    the others are sure to share it, and ``sure_id`` and ``sure`` count such hashes. So a hash that
    stands in very many sets makes no large part.
    """
    kinds = kinds | ({"sure_id": np.int64, "sure": np.int32} if known else {})
    packed = T.StructType([T.StructField("part", T.IntegerType())] + [T.StructField(k, T.BinaryType()) for k in kinds])

    def deal(batches):
        for batch in batches:
            for piece in slices(batch, 0, DEAL_BYTES):
                sets = batch_shingles(piece, words)
                sets = {i: s for i, s in zip(set_ids(sets).tolist(), sets) if len(s)}
                if not sets:
                    continue
                ids, hashes = np.fromiter(sets, np.int64, len(sets)), hash_sets(list(sets.values()))
                owner, found = np.repeat(np.arange(len(ids)), [len(f) for f in hashes]), np.concatenate(hashes)
                sure = np.zeros(len(ids), np.int64)
                if known:
                    order = np.argsort(found, kind="stable")
                    third = np.zeros(len(found), bool)
                    third[order[2:]] = found[order[2:]] == found[order[:-2]]
                    sure = np.bincount(owner[third], minlength=len(ids))
                    owner, found = owner[~third], found[~third]
                part = (found % np.uint64(parts)).astype(np.int32 if parts >> 16 else np.uint16)
                order = np.argsort(part, kind="stable")
                owner, found = owner[order], found[order]
                present, first = np.unique(part[order], return_index=True)
                rows, some = [], np.flatnonzero(sure)
                for a, b in zip(first, np.append(first[1:], len(order))):
                    new = np.flatnonzero(np.append(True, owner[a + 1 : b] != owner[a : b - 1]))
                    fields = {
                        "high": found[a:b] >> np.uint64(32), "low": found[a:b] >> np.uint64(16),
                        "id": ids[owner[a:b][new]], "many": np.diff(np.append(new, b - a)), "sure_id": ids[some], "sure": sure[some],
                    }
                    rows.append([fields[name].astype(kind).tobytes() for name, kind in kinds.items()])
                    some = some[:0]
                blobs = [pa.array(c, pa.binary()) for c in zip(*rows)] if rows else [pa.array([], pa.binary())] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *blobs], names=packed.names)

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(deal, packed)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_grams(docs: DataFrame, words: int, total: int) -> DataFrame:
    """(set_id, shared): how many n-grams of a set stand in other sets too; ``total`` n-grams are dealt to tasks of bounded size."""
    kinds = {"high": np.uint32, "id": np.int64, "many": np.int32}

    def tally(table: pa.Table) -> pa.Table:
        high, ids, many = (_column(table, name, kind) for name, kind in kinds.items())
        own, code = np.unique(ids, return_inverse=True)
        held = high.astype(np.uint64) << np.uint64(32) | np.repeat(code, many).astype(np.uint64)
        held.sort()
        held = held[np.append(True, held[1:] != held[:-1])[: len(held)]]  # equal sets of several slices are one
        again = np.diff(held >> np.uint64(32)) == 0
        shared = held[np.append(again, False)[: len(held)] | np.append(False, again)[: len(held)]]
        count = np.bincount((shared & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(own))
        some = np.flatnonzero(count)
        sure_id, sure = _column(table, "sure_id", np.int64), _column(table, "sure", np.int32)
        return pa.table([np.append(own[some], sure_id), np.append(count[some], sure).astype(np.int64)], names=["set_id", "shared"])

    dealt = _dealt(docs, words, 16 + total // TALLY, kinds, lambda sets: sets, known=True)
    return dealt.groupBy("part").applyInArrow(tally, "set_id long, shared long").groupBy("set_id").agg(F.sum("shared").alias("shared"))


def candidates(spark: SparkSession, docs: DataFrame, words: int, total: int, sign_sets: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """(a, b): ids of different sets that share a signature, each set joined to the smallest one there."""
    kinds = {"high": np.uint32, "low": np.uint16, "id": np.int64, "many": np.int32}

    def meet(table: pa.Table) -> pa.Table:
        high, low, ids, many = (_column(table, name, kind) for name, kind in kinds.items())
        found, ids = high.astype(np.uint64) << np.uint64(16) | low, np.repeat(ids, many)
        order = np.lexsort([ids, found])
        found, ids = found[order], ids[order]
        new = np.append(True, found[1:] != found[:-1])
        smallest = ids[new][np.cumsum(new) - 1]
        pairs = np.unique(np.c_[smallest, ids][smallest != ids], axis=0)
        return pa.table([pairs[:, 0], pairs[:, 1]], names=["a", "b"])

    return _dealt(docs, words, 16 + total // TALLY, kinds, sign_sets).groupBy("part").applyInArrow(meet, "a long, b long")


def _tree(counts: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of a packed R-tree: rows split in halves along the coordinate that spreads most."""
    if len(rows) <= LEAF:
        return [rows]
    own = counts[rows]
    order = rows[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
    return _tree(counts, order[: len(rows) // 2]) + _tree(counts, order[len(rows) // 2 :])


def _overlaps(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of the sorted set ``own`` each of the other sets holds."""
    if not others:
        return np.zeros(0, np.int64)
    grams = np.concatenate(others)
    same = own[np.minimum(np.searchsorted(own, grams), len(own) - 1)] == grams
    return np.add.reduceat(same.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect exactly the sets that similar pairs connect, each set to one of its group.

    ``side`` is 0 or 1 for sets of two blocks, of which only pairs across are
    wanted, or 2 throughout if all pairs are.
    """
    size = np.array([len(s) for s in sets])
    counts = np.array([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
    label = np.arange(len(sets))
    leaves = [leaf for s in np.unique(side) for leaf in _tree(counts, np.flatnonzero(side == s))]
    top = np.array([counts[leaf].max(axis=0) for leaf in leaves])
    least = np.array([size[leaf].min() for leaf in leaves])
    enough = lambda overlap, a, b: overlap * (100 + percent) >= percent * (a + b)  # overlap / union >= threshold
    for i, leaf in enumerate(leaves):
        near = np.flatnonzero(enough(np.minimum(top[i], top).sum(axis=1), least[i], least))
        near = near[(side[leaf[0]] == 2) & (near >= i) | (side[leaf[0]] == 0) & np.array([side[leaves[n][0]] == 1 for n in near], bool)]
        if not len(near):
            continue
        others = np.concatenate([leaves[n] for n in near])
        for x in leaf:
            y = others[label[others] != label[x]]
            y = y[enough(np.minimum(counts[x], counts[y]).sum(axis=1), size[x], size[y])]
            while len(y):
                now, y = y[:LEAF], y[LEAF:]
                now = now[label[now] != label[x]]
                for z in now[enough(_overlaps(sets[x], [sets[i] for i in now]), size[x], size[now])]:
                    if label[z] != label[x]:
                        label[label == label[z]] = label[x]
    return _stars(label)


def _stars(label: np.ndarray) -> list[tuple[int, int]]:
    """Each set with the one its group is labelled by: such links take fewer rounds to follow than chains."""
    at = np.flatnonzero(label != np.arange(len(label)))
    return list(zip(label[at].tolist(), at.tolist()))


def links_by_signature(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """The same as ``links`` for many sets: only those that share a signature are compared.

    Sets with one signature stand in a run. First neighbours in a run are
    compared, which connects most copies. Then each set outside the largest group
    of a run is compared with the rest of that run, so no pair across groups is
    left out, and large groups cost no time of their own.
    """
    size = np.array([len(s) for s in sets])
    counts = np.array([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
    signed = [signatures(s, percent) for s in sets]
    owner, found = np.repeat(np.arange(len(sets)), [len(s) for s in signed]), np.concatenate(signed)
    order = np.lexsort([owner, found])
    owner, run = owner[order], np.cumsum(np.append(0, np.diff(found[order]) != 0))[: len(order)]
    del signed, found, order
    label = np.arange(len(sets))
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    grams, holds = np.split(codes.astype(np.int32), np.cumsum(size)[:-1]), np.zeros(len(known), bool)
    del known, codes

    def connect(x: int, others: np.ndarray) -> None:
        near = np.minimum(counts[x], counts[others]).sum(axis=1) * (100 + percent) >= percent * (size[x] + size[others])
        others = others[near]
        holds[grams[x]] = True
        while len(others):
            now, others = others[:MANY], others[MANY:]
            shared = np.add.reduceat(holds[np.concatenate([grams[y] for y in now])], np.cumsum(size[now]) - size[now], dtype=np.int64)
            for y in now[shared * (100 + percent) >= percent * (size[x] + size[now])].tolist():
                if label[y] != label[x]:
                    label[label == label[y]] = label[x]
            others = others[label[others] != label[x]]
        holds[grams[x]] = False

    at = np.flatnonzero(run[1:] == run[:-1])
    pairs = np.unique(owner[at] * len(sets) + owner[at + 1])
    first, second = pairs // len(sets), pairs % len(sets)
    fit = (side[first] != side[second]) | (side[first] == 2)
    first, second = first[fit], second[fit]
    edges = np.append(np.flatnonzero(np.append(True, np.diff(first) != 0))[: len(first)], len(first)).tolist()
    for a, b in zip(edges, edges[1:]):
        x, others = int(first[a]), second[a:b]
        others = others[label[others] != label[x]]
        if len(others):
            connect(x, others)

    # the largest group of each run waits; all others look for it and for each other
    starts = np.flatnonzero(np.append(True, np.diff(run) != 0))[: len(run)]
    ends = np.append(starts[1:], len(run))
    group, many = np.unique(run * len(sets) + label[owner], return_counts=True)
    by_size = np.lexsort([many, group // len(sets)])
    largest = group[by_size][np.cumsum(np.bincount(group // len(sets), minlength=len(starts))) - 1] % len(sets)
    ask = np.flatnonzero(label[owner] != largest[run])
    ask = ask[np.argsort(owner[ask], kind="stable")]
    edges = np.append(np.flatnonzero(np.append(True, np.diff(owner[ask]) != 0))[: len(ask)], len(ask)).tolist()
    for a, b in zip(edges, edges[1:]):
        x, met = int(owner[ask[a]]), np.zeros(len(sets), bool)
        for r in run[ask[a:b]].tolist():
            met[owner[starts[r] : ends[r]]] = True
        met &= (label != label[x]) & ((side != side[x]) | (side == 2))
        others = np.flatnonzero(met)
        if len(others):
            connect(x, others)
    return _stars(label)


def join(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id that links lead to (or its own)."""
    folder = session.run_folder(spark, "ngram_join")
    # ids may be null or repeated; with a hash of its text, a row is found again
    key = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("version"))
    docs = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    measured = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())])

    def measure():
        def run(texts):
            sets = shingles([t or b"" for t in texts], words)
            return [[len(s) for s in sets], set_ids(sets)]

        return run

    sets = map_texts(docs, measure, measured, "doc").select("doc.*", "n_shingles", "set_id")
    sets = stored(spark, sets, folder, "sets")
    roots = similar_sets(spark, docs.select("doc.*", "text"), sets, percent, words, lambda sets: [signatures(s, percent) for s in sets])
    own = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    rooted = sets.join(roots, sets.set_id == roots.node, "left").select("doc_id", "n_shingles", own.alias("root"))
    smallest = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_sets(
    spark: SparkSession, docs: DataFrame, sets: DataFrame, percent: int, words: int, sign_sets: Callable[[list[np.ndarray]], list[np.ndarray]]
) -> DataFrame:
    """(node, root): ids of sets that links join to others; those that links connect share their root.

    ``docs``: text and columns that name its row; ``sets``: the same columns, set_id and n_shingles.
    ``sign_sets`` gives the hashes of which similar sets have one in common.
    """
    folder = session.run_folder(spark, "similar_sets")
    key = [c for c in docs.columns if c != "text"]
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = stored(spark, shared_grams(docs, words, total).withColumnRenamed("set_id", "node"), folder, "shared")
    free_shuffles(spark)
    # one row stands for all with the same set
    member = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct(*key)).alias("doc"), F.max("n_shingles").alias("size"))
    member = member.join(shared, (member.set_id == shared.node) & (shared.shared * 100 >= member["size"] * percent)).select("set_id", "doc", "size")
    member = stored(spark, member, folder, "members")
    texts = _marked(docs, key, member)
    texts = texts.join(member, [texts[c].eqNullSafe(member["doc"][c]) for c in key]).select("set_id", "size", "text")
    texts = stored(spark, texts.dropDuplicates(["set_id"]), folder, "texts")
    free_shuffles(spark)
    total = member.agg(F.sum("size")).first()[0] or 0
    pairs = stored(spark, candidates(spark, texts, words, total, sign_sets), folder, "candidates")
    clusters = components(spark, pairs, "a", "b")
    return components(spark, verified(spark, texts, clusters, percent, words), "a", "b")


def _marked(docs: DataFrame, key: list[str], member: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` may be a ``doc`` of ``member``, so that few others are moved to join them.

    Hashes of the wanted keys are set in bitmaps of ``MARKS`` bits in all, which bounds what is broadcast.
    """
    place = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(MARKS))
    wanted = member.select(place([F.col("doc")[c] for c in key]).alias("place"))
    marks = wanted.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    own = place([docs[c] for c in key])
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(marks.bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return docs.join(F.broadcast(marks), (F.bitmap_bucket_number(own) == marks.bucket) & marked, "left_semi")


def _blocks(member: DataFrame) -> DataFrame:
    """``member`` (set_id, size, cluster) with block: stretches of each cluster by size of set, ``BLOCK`` n-grams each."""
    # each class of sizes has its stretch among the cluster's n-grams, over which a hash spreads its sets
    member = member.withColumn("class", F.floor(50 * F.log("size")))
    total = member.groupBy("cluster", "class").agg(F.sum("size").alias("total"))
    total = total.withColumn("end", F.sum("total").over(Window.partitionBy("cluster").orderBy("class")))
    place = F.col("end") - F.col("total") * (F.pmod(F.xxhash64("set_id"), F.lit(2**20)) + 1) / 2**20
    return member.join(total, ["cluster", "class"]).select("set_id", "size", "cluster", F.floor(place / BLOCK).alias("block"))


def _spans(member: DataFrame) -> DataFrame:
    """cluster, block, and the smallest and largest size (low, high) in each block."""
    return member.groupBy("cluster", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))


def verified(spark: SparkSession, texts: DataFrame, clusters: DataFrame, percent: int, words: int) -> DataFrame:
    """(a, b): ids of similar sets, enough to connect all that are connected within each cluster.

    ``texts``: set_id, size and text, one row a set; ``clusters``: node (a set's id), root.
    """
    folder = session.run_folder(spark, "verify")
    member = texts.join(clusters, texts.set_id == clusters.node).select("set_id", "size", F.col("root").alias("cluster"))
    member = stored(spark, _blocks(member), folder, "members")
    tasks = 64 + 4 * (member.agg(F.sum("size")).first()[0] or 0) // BLOCK

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("cluster").to_numpy(), kind="stable")
        cluster, ids, side = (table.column(c).to_numpy()[order] for c in ("cluster", "set_id", "side"))
        found = []
        edges = np.append(np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1])), len(cluster)).tolist()
        for a, b in zip(edges, edges[1:]):
            own = pa.table([table.column("text").take(pa.array(order[a:b]))], names=["text"])
            grams = [g for batch in own.to_batches() for g in batch_shingles(batch, words)]
            if len(grams) > 1:
                find = links if len(grams) <= MANY else links_by_signature
                found += [(ids[a + x], ids[a + y]) for x, y in find(grams, side[a:b], percent)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([pairs[:, 0], pairs[:, 1]], names=["a", "b"])

    def compared(dealt: DataFrame) -> DataFrame:
        """Links within each task of ``dealt``: set_id, cluster, first, second and side."""
        # small clusters share a task
        task = F.when(F.col("second") < 0, F.pmod("cluster", F.lit(tasks))).otherwise(F.col("cluster"))
        both = texts.select("set_id", F.col("text").cast("binary").alias("text")).join(dealt.withColumn("task", task), "set_id")
        return both.groupBy("task", "first", "second").applyInArrow(compare, "a long, b long")

    # each block is compared with itself and the next one, which connects most copies of a large cluster
    in_order = Window.partitionBy("cluster").orderBy("block")
    spans = _spans(member).withColumn("before", F.lag("block").over(in_order)).withColumn("blocks", F.count("*").over(Window.partitionBy("cluster")))
    spans = stored(spark, spans, folder, "spans")
    at = F.explode(F.when(F.col("before").isNull(), F.array("block")).otherwise(F.array("before", "block"))).alias("first")
    place = spans.select("cluster", "block", at, F.when(F.col("blocks") == 1, -1).otherwise(0).alias("second"))
    place = place.withColumn("first", F.when(F.col("second") < 0, 0).otherwise(F.col("first")))
    near = member.join(place, ["cluster", "block"]).select("set_id", "cluster", "first", "second", F.lit(2).alias("side"))
    near = stored(spark, compared(near), folder, "near")

    large = spans.filter("blocks > 2")
    if large.isEmpty():
        return near
    # links still missing have an end outside the largest group of their cluster; such sets are compared with all blocks
    roots = components(spark, near, "a", "b")
    grouped = member.join(large.select("cluster").distinct(), "cluster").join(roots, member.set_id == roots.node, "left")
    grouped = stored(spark, grouped.select("set_id", "size", "cluster", F.coalesce("root", "set_id").alias("group")), folder, "groups")
    most = grouped.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    asking = grouped.join(most, "cluster").filter("group <> largest").select("set_id", "size", "cluster")
    asking = stored(spark, _blocks(asking), folder, "asking")
    other = large.select("cluster", F.col("block").alias("second"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    fit = f"low2 * {percent} <= high * 100 and low * {percent} <= high2 * 100"
    pairs = stored(spark, _spans(asking).join(other, "cluster").filter(fit).select("cluster", F.col("block").alias("first"), "second"), folder, "pairs")
    asks = asking.withColumnRenamed("block", "first").join(pairs, ["cluster", "first"]).withColumn("side", F.lit(0))
    asked = member.withColumnRenamed("block", "second").join(pairs, ["cluster", "second"]).withColumn("side", F.lit(1))
    columns = ["set_id", "cluster", "first", "second", "side"]
    return near.unionByName(stored(spark, compared(asks.select(columns).unionByName(asked.select(columns))), folder, "far"))
