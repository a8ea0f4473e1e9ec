"""Align the tokens of two tokenizers over the same texts, and find which tokens stand for each other.

Both tokenizers cut a text, with one blank before it, into tokens whose bytes
join up to the text again. Where a token of each ends at the same byte, a group
of tokens ends. Every pair of tokens of one group whose bytes overlap is a link,
and links of equal token ids are counted over all texts.

Groups come from the two lists of token ends. As long as tokens correspond one
to one, both lists agree at a fixed index shift. Such stretches are jumped by
probing 1, 2, 4, ... ends at once; where they stop, the irregular group is
resolved end by end and the shift updated.

Neither tokenizer merges across a blank between two visible characters, so texts
are cut there, and each distinct unit is encoded and aligned once a slice. A
slice keeps its links as numbers of its own distinct pairs. Only those pairs are
shuffled: once to count them, once to bring the counts back to their slice.

Null and empty texts, and texts that a tokenizer doesn't give back byte for
byte, have no tokens: zeros and an empty digest. Repeated rows each count, an
empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session
from meridian.llm.batches import slices, stored
from meridian.llm.packs import numbered, pack_numbers, unpack_numbers
from meridian.llm.units import SPLIT_PATTERN

#: Text that one slice aligns, and how many units one call encodes.
TEXT_BYTES, UNITS = 3 << 20, 500

#: First bytes of the characters that may be white space beyond the blank and ASCII controls.
_WIDE_BLANKS = [0xC2, 0xE1, 0xE2, 0xE3]

#: A blank between two visible characters, where texts may be cut.
_CUT = re.compile(rb"[^ ] [!-\xff]")


def aligned_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side have passed at the end of each group; ``a`` and ``b`` hold rising token ends."""
    passed_a, passed_b = [], []
    i = shift = 0
    while i < len(a):
        start, step = i, 1
        while i < len(a) and a[i : i + step] == b[i + shift : i + shift + step]:
            i, step = min(i + step, len(a)), step * 2
        while step > 1:
            step //= 2
            if i < len(a) and a[i : i + step] == b[i + shift : i + shift + step]:
                i = min(i + step, len(a))
        passed_a += range(start + 1, i + 1)
        passed_b += range(start + shift + 1, i + shift + 1)
        if i == len(a):
            break
        j = i + shift
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        passed_a.append(i)
        passed_b.append(j)
        shift = j - i
    return passed_a, passed_b


class Side:
    """One tokenizer: ids of a text that starts with a blank, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self._encode, self._tokens = encode, tokens
        self._size = np.array([len(t) for t in tokens], np.int64)
        #: whether no token goes on where texts are cut
        self.stops_at_blanks = not any(m[0][2] not in _WIDE_BLANKS for t in tokens for m in _CUT.finditer(t))

    def one(self, unit: bytes) -> list[int] | None:
        """The ids of one unit, None if their bytes are not the unit's."""
        ids = self._encode(unit.decode(errors="replace"))
        return ids if b"".join(map(self._tokens.__getitem__, ids)) == unit else None

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._size[ids])


@lru_cache(maxsize=2)
def byte_level(content: bytes) -> Side:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library.

    Its ids rise in the order of its merges, so they serve as the ranks by which
    tiktoken merges, several times faster. Other vocabularies are refused.
    """
    import tiktoken

    model = json.loads(content)["model"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if [model["vocab"][t] for t in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the ids of a byte-level vocabulary must rise in the order of its merges")
    ranks = {bytes(letters[c] for c in token): model["vocab"][token] for token in [*letters, *merged]}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Side(encoding.encode_ordinary, sorted(ranks, key=ranks.get))


@lru_cache(maxsize=2)
def pieces(content: bytes) -> Side:
    """A SentencePiece model that puts a blank before every text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    numbers = range(model.get_piece_size())
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in numbers
    ]
    return Side(lambda text: model.encode(text[1:]), tokens)


def cut_units(texts: list[bytes], whole: bool) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(unit, per_text, units): unit numbers of all texts in a row, how many each text has, and the distinct units."""
    joined = b"".join(b" " + t for t in texts)
    data = np.frombuffer(joined, np.uint8)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    start = np.zeros(len(data) + 1, bool)
    if not whole:
        visible = (data > 32) & ~np.isin(data, _WIDE_BLANKS)
        start[1:-2] = (data[1:-1] == 32) & (data[:-2] != 32) & visible[2:]
    start[first] = True
    edge = np.flatnonzero(start)
    unit, units = numbered(data, edge[1:])
    return unit, np.diff(np.searchsorted(edge, first)), units


def encode_units(side: Side, units: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, length, whole): the ids of all units in a row, how many each has, and which units come back byte for byte."""
    # units that start with one blank and don't end with one can share a call, if they come back from it unchanged
    shared = np.array([side.stops_at_blanks and len(u) > 1 and u[1] > 32 and u[1] not in _WIDE_BLANKS and u[-1] != 32 for u in units], bool)
    plain, together = np.flatnonzero(shared), []
    for start in range(0, len(plain), UNITS):
        own = side.one(b"".join([units[i] for i in plain[start : start + UNITS]]))
        if own is None:
            shared[plain[start : start + UNITS]] = False
        else:
            together += own
    plain = np.flatnonzero(shared)
    rest = np.flatnonzero(~shared)
    alone = [side.one(units[i]) for i in rest]
    ids = np.array([*together, *(i for own in alone for i in own or [])], np.int64)
    last = np.searchsorted(side.ends(ids[: len(together)]), np.cumsum([len(units[i]) for i in plain]))
    length, whole = np.zeros(len(units), np.int64), np.ones(len(units), bool)
    length[plain] = np.diff(last + 1, prepend=0)
    length[rest] = [len(own or []) for own in alone]
    whole[rest] = [own is not None for own in alone]
    start = np.zeros(len(units), np.int64)
    order = np.append(plain, rest)
    start[order] = np.cumsum(length[order]) - length[order]
    return ids[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(len(ids))], length, whole


def written_groups(ids: list[np.ndarray], passed: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and where each group ends in that text."""
    token = np.zeros(sum(map(len, ids)), np.int64)
    mark = np.zeros(len(token), np.int8)
    before = [np.append(0, passed[1])[:-1], passed[0]]  # tokens of the other side written before those of a group
    for side, (own, other) in enumerate(zip(passed, before)):
        place = np.arange(len(ids[side])) + np.repeat(other, np.diff(own, prepend=0))
        token[place] = ids[side]
        mark[place[own - 1]] = side + 1
    text = pc.binary_join_element_wise(
        pa.array(token).cast(pa.large_string()), pa.DictionaryArray.from_arrays(pa.array(mark), [",", "|", ";"]).cast(pa.large_string()),
        pa.scalar("", pa.large_string()),
    )
    if not len(token):
        return b"", np.zeros(0, np.int64)
    ends = np.frombuffer(text.buffers()[1], np.int64)[1 : len(text) + 1]
    return text.buffers()[2].to_pybytes(), ends[passed[0] + passed[1] - 1]


def align_slice(texts: list[bytes], a: Side, b: Side) -> dict:
    """Alignment of a slice of texts: figures per text, and its links as numbers of the distinct id pairs."""
    unit, per_text, units = cut_units(texts, not (a.stops_at_blanks and b.stops_at_blanks))
    units = units.to_pylist()
    sides = [encode_units(side, units) for side in (a, b)]
    whole = sides[0][2] & sides[1][2]
    ids = [found[np.repeat(whole, length)] for found, length, _ in sides]
    size = [np.where(whole, length, 0) for _, length, _ in sides]
    ends = [side.ends(found) for side, found in zip((a, b), ids)]
    passed = [np.array(p, np.int64) for p in aligned_ends(ends[0].tolist(), ends[1].tolist())]
    written, ends_written = written_groups(ids, passed)
    # every unit ends a group, and every byte where a token ends closes one link
    last = np.searchsorted(passed[0], np.cumsum(size[0]), side="right")
    n_groups = np.diff(last, prepend=0)
    cuts = np.append(0, ends_written)[last].tolist()
    shown = [written[x:y] for x, y in zip([0, *cuts], cuts)]
    closes = np.zeros(max((e[-1] for e in ends if len(e)), default=0) + 1, bool)
    closes[ends[0]] = closes[ends[1]] = True
    close = np.flatnonzero(closes)
    linked = [found[np.searchsorted(end, close)] for found, end in zip(ids, ends)]
    bounds = np.cumsum([len(u) if w else 0 for u, w in zip(units, whole.tolist())])
    n_links = np.diff(np.searchsorted(close, bounds, side="right"), prepend=0)
    pairs, link = np.unique(linked[1] << 32 | linked[0], return_inverse=True)

    text = np.repeat(np.arange(len(texts)), per_text)
    fine = np.ones(len(texts), bool)
    fine[text[~whole[unit]]] = False
    used = np.where(fine, per_text, 0)
    unit = unit[fine[text]]
    often = np.bincount(unit, minlength=len(units))
    counts = np.bincount(link, np.repeat(often, n_links), len(pairs)).astype(np.int64)
    figures = [per_slot(values[unit], used) for values in (size[0], size[1], n_groups, n_links)]
    parts, digests, start = [shown[u] for u in unit.tolist()], [], 0
    for many in used.tolist():
        digests.append(hashlib.sha256(b"".join(parts[start : start + many])[:-1]).hexdigest() if many else "")
        start += many
    return {"figures": figures, "digests": digests, "pairs": pairs, "counts": counts,
            "packed": [pack_numbers(x) for x in (used, unit, n_links, link)]}


def per_slot(values: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Sums of ``values``, of which ``many[i]`` in a row belong to slot ``i``."""
    sums = np.append(0, np.cumsum(values))
    end = np.cumsum(many)
    return sums[end] - sums[end - many]


_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
_PACKED = ["units_per_text", "unit", "links_per_unit", "link"]


def align(spark: SparkSession, docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    Side A is the byte-level vocabulary, side B the piece model. ``n_best`` counts
    the links whose ids are linked more often than, or as often as, any other pair
    with that B id; ``count_sum`` adds up the counts of all links.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    longs = T.ArrayType(T.LongType())
    sliced = T.StructType([
        T.StructField("ids", T.ArrayType(read.schema["id"].dataType)), *(T.StructField(f, longs) for f in _FIGURES),
        T.StructField("groups_sha256", T.ArrayType(T.StringType())), *(T.StructField(f, T.BinaryType()) for f in _PACKED),
        T.StructField("pairs", longs), T.StructField("counts", longs),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(sliced)
        a, b = byte_level(byte_vocabulary), pieces(piece_model)
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                texts = part.column(1).to_pylist()
                real = [i for i, t in enumerate(texts) if t]
                found = align_slice([texts[i] for i in real], a, b)
                figures = np.zeros((len(_FIGURES), len(texts)), np.int64)
                figures[:, real] = found["figures"]
                digests, used = [""] * len(texts), np.zeros(len(texts), np.int64)
                used[real] = unpack_numbers(found["packed"][0])
                for i, digest in zip(real, found["digests"]):
                    digests[i] = digest
                row = [part.column(0).to_pylist(), *figures, digests, pack_numbers(used), *found["packed"][1:], found["pairs"], found["counts"]]
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row, out)], schema=out)

    folder = session.run_folder(spark, "token_alignment")
    parts = stored(spark, read.mapInArrow(cut, sliced).withColumn("slice", F.monotonically_increasing_id()), folder, "slices")
    pairs = parts.select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select("slice", "place", "pair.*")
    total = pairs.groupBy("pairs").agg(F.sum("counts").alias("total")).withColumn("b", F.shiftright("pairs", 32))
    highest = total.groupBy("b").agg(F.max("total").alias("highest"))
    judged = total.join(highest, "b").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = pairs.join(judged, "pairs").groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("known"))
    result = T.StructType([
        T.StructField(id_col, read.schema["id"].dataType), *(T.StructField(f, T.LongType()) for f in [*_FIGURES, "n_best", "count_sum"]),
        T.StructField("groups_sha256", T.StringType()),
    ])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(result)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                used, unit, per_unit, link = (unpack_numbers(one[f].as_py()) for f in _PACKED)
                sums = []
                for field, kind in (("best", np.int64), ("total", np.int64)):
                    values = one["known"].values
                    values = values.field(field).to_numpy(zero_copy_only=False).astype(kind) if values is not None else np.zeros(0, kind)
                    sums.append(per_slot(per_slot(values[link], per_unit)[unit], used))
                columns = [one["ids"].values, *(one[f].values for f in _FIGURES), *map(pa.array, sums), one["groups_sha256"].values]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    return parts.drop("pairs", "counts").join(known, "slice", "left").mapInArrow(judge, result)
