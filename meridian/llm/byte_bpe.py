"""Byte-level BPE: encode texts to token ids by merging many words at once, and decode them back.

Distinct words are laid out as rows of padded NumPy matrices, one matrix per
length range. In each round every unfinished row merges its leftmost pair of
lowest rank, so a matrix gets one column narrower, and finished rows leave it.
Ranks of pairs come from a hash table held in two arrays.

Ids equal those of the usual rank-file encoders without special tokens. Null
texts count as empty: no ids, no bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meridian.llm.batches import map_texts
from meridian.llm.units import TextEncoder, read_ranks

NONE = np.int32(2**31 - 1)

#: Text encoded at once.
TEXT_BYTES = 1 << 20

#: Cells per matrix, and the longest word laid out in one. Longer runs are merged
#: from a heap, since a matrix costs the square of the length.
CELLS, LONGEST = 400_000, 2_048


class PairTable:
    """Rank of a pair of token ids, by open addressing in arrays."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(len(pairs) * 2).bit_length())
        self._shift = np.uint64(64 - bits)
        self._key = np.full(2**bits, 2**64 - 1, np.uint64)
        self._rank = np.full(2**bits, NONE, np.int32)
        slot, todo = self._slot(pairs), np.arange(len(pairs))
        self._probes = 0
        while len(todo):
            free = todo[self._rank[slot[todo]] == NONE]
            self._key[slot[free]] = pairs[free]  # of several pairs at one slot the last stays
            won = free[self._key[slot[free]] == pairs[free]]
            self._rank[slot[won]] = ranks[won]
            todo = np.setdiff1d(todo, won, assume_unique=True)
            slot[todo] = (slot[todo] + 1) % len(self._key)
            self._probes += 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NONE`` where the pair never merges or an id is negative."""
        pairs = (left.astype(np.int64).view(np.uint64) << np.uint64(32)) | (right.astype(np.int64).view(np.uint64) & np.uint64(2**32 - 1))
        slot = self._slot(pairs)
        rank = np.where(self._key[slot] == pairs, self._rank[slot], NONE)
        open_ = np.flatnonzero((self._key[slot] != pairs) & (self._rank[slot] != NONE))
        for _ in range(self._probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) % len(self._key)
            at = slot[open_]
            hit = self._key[at] == pairs[open_]
            rank[open_[hit]] = self._rank[at[hit]]
            open_ = open_[~hit & (self._rank[at] != NONE)]
        return rank


class ByteBpe:
    """Merge rules of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        found = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        table = np.array(found, np.uint64).reshape(-1, 2)
        self._pairs = PairTable(table[:, 0].copy(), table[:, 1].astype(np.int32))
        self._byte_pairs = self._pairs(np.repeat(self._bytes, 256), np.tile(self._bytes, 256))

    def content(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, length): ids after all merges, and where in them those of each word stand."""
        size = np.array([len(w) for w in words], np.int64)
        order = np.argsort(size, kind="stable")
        done, start = [], 0
        while start < len(order):
            # rows of one matrix differ in length by a quarter at most, and hold a bounded number of cells
            least = size[order[start]]
            if least > LONGEST:
                rows, stop = order[start : start + 1], start + 1
                ids = self._merge_long(words[rows[0]])
                done.append((rows, np.array([len(ids)]), ids))
            else:
                stop = np.searchsorted(size[order], min(LONGEST, max(least + 1, least * 5 // 4)), side="right")
                stop = min(stop, start + max(1, CELLS // (least + 1)))
                rows = order[start:stop]
                done += [(rows[r], n, ids) for r, n, ids in self._merge_matrix([words[i] for i in rows], size[rows])]
            start = stop
        rows, length, ids = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, int) for k in range(3))
        begin, many = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        begin[rows], many[rows] = np.cumsum(length) - length, length
        return ids.astype(np.int32), begin, many

    def _merge_matrix(self, words: list[bytes], size: np.ndarray):
        """Yield (rows, lengths, ids) of the rows that finish in each round."""
        ids, rank = np.full((2, len(words), size.max()), -1, np.int32)
        place = np.arange(ids.shape[1]) < size[:, None]
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids[place] = self._bytes[raw]
        rank[place] = np.append(self._byte_pairs[raw[:-1].astype(np.int64) << 8 | raw[1:]], NONE)
        rank[np.arange(len(words)), size - 1] = NONE  # the last byte of a word has no pair
        rank[~place] = NONE
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)  # a word that is a token needs no merging
        yield np.flatnonzero(whole >= 0), np.ones((whole >= 0).sum(), np.int64), whole[whole >= 0]
        rows = np.flatnonzero(whole < 0)
        ids, rank = ids[rows], rank[rows]
        while len(rows):
            n = np.arange(len(rows))
            at = rank.argmin(axis=1)
            least = rank[n, at]
            live = least != NONE
            if not live.all():
                over = ids[~live]
                yield rows[~live], (over >= 0).sum(axis=1), over[over >= 0]
                rows, ids, rank, at, least = rows[live], ids[live], rank[live], at[live], least[live]
                n = n[: len(rows)]
            if not len(rows):
                return
            ids[n, at] = least
            ids, rank = _without(ids, at + 1), _without(rank, at)
            left = np.where(at > 0, ids[n, at - 1], -1)
            right = np.where(at + 1 < ids.shape[1], ids[n, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            rank[n, at] = self._pairs(least, right)
            inner = at > 0
            rank[n[inner], at[inner] - 1] = self._pairs(left[inner], least[inner])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one very long run, lowest rank first and leftmost on ties."""
        ids = self._bytes[np.frombuffer(word, np.uint8)]
        rank = self._pairs(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(rank) if r != NONE]
        heapq.heapify(heap)
        ids, end = ids.tolist(), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= end or self._rank_of(ids[i], ids[j]) != r:
                continue  # a neighbour has merged since
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (new := self._rank_of(ids[left], ids[after[left]])) is not None:
                    heapq.heappush(heap, (new, left))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _rank_of(self, left: int, right: int) -> int | None:
        return self.ranks.get(self.tokens[left] + self.tokens[right])


def _without(cells: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``cells`` with one cell less in each row."""
    stay = np.ones(cells.shape, bool)
    stay[np.arange(len(cells)), column] = False
    return cells[stay].reshape(len(cells), -1)


@lru_cache(maxsize=2)
def _rules(lines: bytes) -> tuple[ByteBpe, TextEncoder]:
    rules = ByteBpe(read_ranks(lines))
    return rules, TextEncoder(rules.merge)


def encode(docs: DataFrame, vocabulary: bytes, with_content: bool = False) -> DataFrame:
    """doc_id and token_ids (array of int) per document; ``vocabulary`` is the content of a rank file.

    ``with_content`` adds ``content``, the bytes that the ids decode to, at no
    further pass over the texts.
    """
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("content", T.BinaryType())]

    def make():
        rules, encoder = _rules(vocabulary)

        def ids(texts):
            found, ends = encoder([t or b"" for t in texts])
            columns = [pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), found)]
            if with_content:
                columns.append([rules.content(own.tolist()) for own in np.split(found, ends[:-1])])
            return columns

        return ids

    return map_texts(docs, make, T.StructType(fields if with_content else fields[:1]), limit=TEXT_BYTES)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, token_ids and the decoded bytes as ``content``; null ids decode to nothing."""
    read = encoded.select("doc_id", "token_ids")
    schema = T.StructType([*read.schema, T.StructField("content", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _rules(vocabulary)[0]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                content = [rules.content(ids) for ids in _lists(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(content, pa.binary())], names=schema.names
                )

    return read.mapInArrow(run, schema)


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    for ids in column:
        yield ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
