"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of ``least`` bytes that also starts in a
document with a smaller id. A suffix array of the whole corpus would not fit
anywhere, so texts are first cut at content-defined places: of the ``GRAM``-byte
strings in each window of ``least`` bytes, the one with the smallest hash is its
anchor, and neighbouring windows with the same anchor form a stretch. Equal
windows have equal anchors, so equal strings always meet when stretches are
shuffled by anchor.

* A stretch that some earlier document has in full is removed there and then.
* Where stretches share an anchor but differ, as at the edges of a copied
  passage, their bytes are fetched, and the suffixes whose first ``least`` bytes
  stand in several places are put in suffix order. The
  longest-previous-factor rule, restricted to matches of ``least`` bytes, finds
  the earlier match: the smallest document among the previous and next suffixes
  that share these bytes. Of equal stretches in one document a single one is
  fetched; what is found in it goes from the others too.

Null and empty texts keep nothing and lose nothing. Rows with the same id never
remove each other's text; a null id counts as the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import free_shuffles, slices, stored
from meridian.llm.hashing import SpanHasher

GRAM = 16

#: Text bytes whose stretches are compared in one group.
GROUP_BYTES = 6 << 20

#: Groups that one such group is dealt into, by anchor, where the bytes themselves are compared.
PARTS = 16

#: Text bytes that a task hashes at once, and whose stretches it sends off together.
HASH_BYTES, PACK_BYTES = 1 << 20, 8 << 20

#: Columns of a packed set of stretches. Half an anchor's hash is enough: strangers that meet are told apart later.
_FIELDS = {"anchor": np.uint32, "content": np.uint64, "doc": np.int64, "version": np.int64, "many": np.int32, "start": np.uint32, "length": np.uint16}
_LAST = 2**63 - 1


def stretches(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """(text number, start, end, anchor hash, content hash) of every stretch; starts count within the text."""
    size = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(size) - size
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < least:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = SpanHasher(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    grams = hashes.windows(GRAM)
    # smallest hash in each window, the leftmost on ties: the place rides along in the low bits
    low, span = grams >> bits << bits | at.astype(np.uint64), 1
    while 2 * span <= least - GRAM + 1:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    rest = least - GRAM + 1 - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # a stretch ends where the anchor changes, and where windows would run over the end of a text
    last = first + size - least
    cuts = np.sort(np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, first, np.maximum(last + 1, first), [len(anchor)]]))
    cuts = cuts[np.append(True, cuts[1:] > cuts[:-1]) & (cuts <= len(anchor))]
    start, end = cuts[:-1], cuts[1:] - 1 + least
    text = np.searchsorted(first, start, side="right") - 1
    whole = start <= last[text]
    text, start, end = text[whole], start[whole], end[whole]
    return text, start - first[text], end - first[text], grams[anchor[start]], hashes(start, end)


def earlier_matches(data: np.ndarray, piece: np.ndarray, doc: np.ndarray, least: int) -> np.ndarray:
    """Places in ``data`` where ``least`` bytes start that also start in a piece of a smaller document.

    ``piece`` numbers the piece each byte belongs to and ``doc`` gives each
    piece's document. Strings never run over the end of their piece.
    """
    if len(data) < least:
        return np.zeros(0, np.int64)
    start = np.flatnonzero(piece[: len(data) - least + 1] == piece[least - 1 :])
    hashes = SpanHasher(data).windows(least)
    # most suffixes share their first bytes with no other and need no place in the order
    bits = np.uint64(len(data).bit_length())
    low = np.sort(hashes[start] >> bits << bits | start.astype(np.uint64))
    same = low[1:] >> bits == low[:-1] >> bits
    start = (low[(np.append(same, False) | np.append(False, same))[: len(low)]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if not len(start):
        return start
    start = start[np.argsort(hashes[start])]
    new = np.append(True, np.diff(hashes[start]) != 0)
    # equal hashes count only where the bytes are equal too
    width = min(8, least)
    words = np.ndarray(len(data) - width + 1, f"V{width}" if width < 8 else np.uint64, data, strides=(1,))
    for i in [*range(0, least - width, width), least - width]:
        at = words[start + i]
        new[1:] |= at[1:] != at[:-1]
    # suffix order: of equal beginnings one is compared with the others
    begin = np.lib.stride_tricks.sliding_window_view(data, least)[start[new]].view(f"S{least}").ravel()
    rank = np.argsort(np.argsort(begin))[np.cumsum(new) - 1]
    order = np.argsort(rank, kind="stable")
    start = start[order]
    return np.sort(start[previous_factors(rank[order], doc[piece[start]], least) == least])


def previous_factors(rank: np.ndarray, doc: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in order, how many bytes, ``least`` at most, each shares with a suffix of a smaller document.

    ``rank`` is equal where the first ``least`` bytes are, so suffixes share them
    with all of their run. The nearest smaller documents before and after a suffix
    give its longest earlier match; both lie in its run, or the match is shorter
    and counts as none.
    """
    if not len(rank):
        return np.zeros(0, np.int64)
    documents, number = np.unique(doc, return_inverse=True)
    run = np.append(0, np.cumsum(np.diff(rank) != 0))
    # a running minimum starts afresh with each run, since each run's values lie below those of all runs before
    before = np.minimum.accumulate(number - run * len(documents)) + run * len(documents)
    back = run[-1] - run[::-1]
    after = (np.minimum.accumulate(number[::-1] - back * len(documents)) + back * len(documents))[::-1]
    return np.where(np.minimum(before, after) < number, least, 0)


def repeated_spans(spark: SparkSession, docs: DataFrame, text_col: str, least: int, folder: str) -> DataFrame:
    """doc, version, start, end of spans to remove; they may overlap. ``docs`` has the keys _doc and _version."""
    texts = docs.select("_doc", "_version", F.col(text_col).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(max(16, total // GROUP_BYTES))
    packed = T.StructType([T.StructField("group", T.IntegerType())] + [T.StructField(f, T.BinaryType()) for f in _FIELDS])

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 2, PACK_BYTES):
                # hashing takes many times the memory of its text, what it finds takes little
                hashed, rows = [], 0
                for few in slices(part, 2, HASH_BYTES):
                    text, *columns = stretches([t or b"" for t in few.column(2).to_pylist()], least)
                    hashed.append((text + rows, *columns))
                    rows += len(few)
                text, start, end, anchor, content = map(np.concatenate, zip(*hashed))
                doc, version = (part.column(i).to_numpy() for i in (0, 1))
                group = (anchor % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                columns = [c[order] for c in (anchor >> np.uint64(32), content, text, start, end - start)]
                present, first = np.unique(group[order], return_index=True)
                rows = []
                for a, b in zip(first, np.append(first[1:], len(order))):
                    anchors, contents, owner, starts, lengths = (c[a:b] for c in columns)
                    owner, many = np.unique(owner, return_counts=True)  # ascending already, so each text is named once
                    fields = zip(_FIELDS.values(), (anchors, contents, doc[owner], version[owner], many, starts, lengths))
                    rows.append([values.astype(kind).tobytes() for kind, values in fields])
                blobs = [pa.array(c, pa.binary()) for c in zip(*rows)] if rows else [pa.array([], pa.binary())] * len(_FIELDS)
                yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *blobs], names=packed.names)

    spans = T.StructType([T.StructField(c, T.LongType()) for c in ("doc", "version", "start", "end")])
    # copies: version and start of equal stretches in the same document, as pairs of 64-bit numbers
    judged = T.StructType([*spans, T.StructField("group", T.IntegerType()), T.StructField("copies", T.BinaryType())])

    def compare(table: pa.Table) -> pa.Table:
        anchor, content, doc, version, many, start, length = (
            np.frombuffer(b"".join(table.column(f).to_pylist()), kind) for f, kind in _FIELDS.items()
        )
        doc, version = np.repeat(doc, many), np.repeat(version, many)
        order = np.lexsort([doc, content, anchor])
        anchor, content, doc, version, start, length = (c[order] for c in (anchor, content, doc, version, start, length))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = doc > doc[first]
        kinds = np.add.reduceat(new, np.flatnonzero(new_anchor))  # different stretches with this anchor
        unclear = new & (kinds[np.cumsum(new_anchor) - 1] > 1)
        pick = np.flatnonzero(later | unclear)
        again = np.flatnonzero(unclear[first] & ~later & ((version != version[first]) | (start != start[first])))
        places = np.unique(np.c_[first[again], version[again], start[again]], axis=0)
        held, at = np.unique(places[:, 0], return_index=True)
        copies = np.full(len(pick), None, object)
        copies[np.searchsorted(pick, held)] = [p.tobytes() for p in np.split(places[:, 1:], at[1:])][: len(held)]
        group = table.column("group")[0].as_py() * PARTS + anchor[pick].astype(np.int64) % PARTS
        group = pa.array(np.where(later[pick], -1, group), pa.int32())
        start, end = start[pick].astype(np.int64), start[pick].astype(np.int64) + length[pick]
        return pa.table([*map(pa.array, (doc[pick], version[pick], start, end)), group, pa.array(copies, pa.binary())], names=judged.names)

    found = stored(spark, texts.mapInArrow(cut, packed).groupBy("group").applyInArrow(compare, judged), folder, "stretches")
    free_shuffles(spark)
    wanted = found.filter("group >= 0").groupBy("doc", "version").agg(F.collect_list(F.struct("group", "start", "end", "copies")).alias("wanted"))
    # all columns of ``docs`` are kept here, so that Spark shuffles them once for this join and the last one
    fetched = docs.join(wanted, (docs._doc == wanted.doc) & (docs._version == wanted.version)).drop("doc", "version")
    keys = [fetched.columns.index(c) for c in ("_doc", "_version", text_col, "wanted")]
    piece = T.StructType([judged["group"], *spans[:3], judged["copies"], T.StructField("bytes", T.BinaryType())])

    def fetch(batches):
        for batch in batches:
            for part in slices(batch, keys[2]):
                doc, version, text, own = (part.column(k) for k in keys)
                places = own.flatten()
                row = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
                group, start, end = (places.field(i).to_numpy() for i in range(3))
                texts = text.cast(pa.binary()).to_pylist()
                strings = [texts[r][a:b] for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())]
                arrays = (group, doc.to_numpy()[row], version.to_numpy()[row], start)
                blobs = [places.field(3).cast(pa.binary()), pa.array(strings, pa.binary())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), *blobs], names=piece.names)

    def order_suffixes(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("version", "ascending"), ("start", "ascending")])
        texts = table.column("bytes").to_pylist()
        size = np.array([len(t) for t in texts])
        doc, version, start = (table.column(c).to_numpy() for c in ("doc", "version", "start"))
        owner = np.repeat(np.arange(len(texts)), size)
        at = earlier_matches(np.frombuffer(b"".join(texts), np.uint8), owner, doc, least)
        own = owner[at]
        begin = at - (np.cumsum(size) - size)[own]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(own) != 0))[: len(at)]
        last = np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)[: new.sum()]
        own, begin, end = own[new], begin[new], begin[last] + least
        # each span stands in its piece and in the copies of that piece
        copies = [np.frombuffer(c or b"", np.int64).reshape(-1, 2) for c in table.column("copies").take(pa.array(own)).to_pylist()]
        span = np.append(np.arange(len(own)), np.repeat(np.arange(len(own)), [len(c) for c in copies])).astype(np.int64)
        version, start = np.concatenate([np.c_[version[own], start[own]], *copies]).T
        return pa.table([doc[own][span], version, start + begin[span], start + end[span]], names=spans.names)

    edges = fetched.mapInArrow(fetch, piece).groupBy("group").applyInArrow(order_suffixes, spans)
    return found.filter("group < 0").drop("group", "copies").unionByName(edges)


def remove_repeats(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50, whole_characters: bool = False
) -> DataFrame:
    """``docs`` with two more columns: ``_kept`` (binary: the text without repeats) and ``_removed`` (array of start, end).

    With ``whole_characters`` a character that is only partly repeated stays, so that ``_kept`` is valid UTF-8.
    """
    folder = session.run_folder(spark, "suffix_dedup")
    # columns go by number on the way, so that none of their names clashes
    names = docs.columns
    id_col, text_col = (f"_{names.index(c)}" for c in (id_col, text_col))
    docs = docs.toDF(*(f"_{i}" for i in range(len(names))))
    keyed = docs.withColumns({
        "_doc": F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)), "_version": F.coalesce(F.xxhash64(text_col), F.lit(0)),
    })
    spans = repeated_spans(spark, keyed, text_col, least, folder).groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("_spans")
    )
    joined = keyed.join(spans, (F.col("_doc") == spans.doc) & (F.col("_version") == spans.version), "left").drop("_doc", "_version", "doc", "version")
    place = joined.columns.index(text_col)
    pairs = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*joined.schema][:-1] + [T.StructField("_kept", T.BinaryType()), T.StructField("_removed", pairs)])

    def cut(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, place):
                kept, removed = [], []
                for text, own in zip(part.column(place).cast(pa.binary()).to_pylist(), part.column(-1 + part.num_columns)):
                    text, merged = text or b"", _merge(own)
                    if whole_characters:
                        merged = _inward(merged, np.frombuffer(text + b" ", np.uint8))
                    edges = [0, *merged.ravel().tolist(), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in merged.tolist()])
                columns = [c.cast(f.type) for c, f in zip(part.columns[:-1], out)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, out.field(-2 + len(out)).type), pa.array(removed, out.field(-1 + len(out)).type)], schema=out)

    return joined.mapInArrow(cut, schema).toDF(*names, "_kept", "_removed")


def _merge(spans: pa.ListScalar) -> np.ndarray:
    """Overlapping and touching (start, end) joined, in order."""
    if not spans.is_valid or not len(spans.values):
        return np.zeros((0, 2), np.int64)
    start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    return np.c_[start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]]


def _inward(spans: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``spans`` without the bytes at either end that belong to a character partly outside."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    start = first[np.searchsorted(first, spans[:, 0])]
    end = first[np.searchsorted(first, spans[:, 1], side="right") - 1]
    return np.c_[start, end][start < end]
