"""Split texts as rank-file vocabularies ask for, and encode each distinct match once.

The split pattern is evaluated for a whole slice of texts at once: every
character gets a class (letter, number, white space, other), and matches start
where classes change, with the pattern's rules for spaces and contractions.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from meridian.llm.hashing import SpanHasher

#: The pattern that ``split`` follows; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    return table


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(_classes() == LETTER):
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


def letter_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code, start, end, text): the texts' characters in lower case and each run of letters, with its text's number."""
    joined = b"\n".join([*texts, b""]).decode()
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letter = np.concatenate([[False], _classes()[code] == LETTER, [False]])
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.searchsorted(np.flatnonzero((raw & 0xC0) != 0x80), np.cumsum([len(t) + 1 for t in texts]))
    return _lower()[code], edge[::2], edge[1::2], np.searchsorted(ends, edge[::2], side="right")


def split(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, start, end, text): the joined UTF-8 bytes, each match's span in them, and its text's number."""
    joined = b"\0".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    code = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    kind = _classes()[code]
    kind[np.searchsorted(at, breaks)] = BREAK
    before = np.concatenate([[BREAK], kind[:-1]]).astype(np.uint8)
    fresh = (kind != before) | (kind == BREAK)
    after_blank = np.concatenate([[False], code[:-1] == 32]) & (before == SPACE)
    seen = kind < SPACE
    start = fresh & ~(seen & after_blank)
    # the last white space before a visible character starts a match, with that character if it is a blank
    start[:-1] |= (kind[:-1] == SPACE) & seen[1:]
    _contractions(code, kind, start)
    begin = np.flatnonzero(start)
    end = np.append(begin[1:], len(code))
    real = kind[begin] != BREAK
    at = np.append(at, len(data))
    begin, end = at[begin[real]], at[end[real]]
    return data, begin, end, np.searchsorted(breaks, begin)


def _contractions(code: np.ndarray, kind: np.ndarray, start: np.ndarray) -> None:
    """Let 's, 't, 're, 've, 'm, 'll and 'd end their match, where one starts at the apostrophe."""
    at = np.flatnonzero((code == ord("'")) & start)
    at = at[at + 2 < len(code)]
    one = np.isin(code[at + 1], [ord(c) for c in "stmd"])
    two = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (code[at + 1] == ord(a)) & (code[at + 2] == ord(b))
    start[at[one | two] + 1] = False
    start[at[one] + 2] = True
    start[at[two] + 3] = True


Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


class TextEncoder:
    """Token ids of texts, with every distinct match encoded once while it is remembered.

    ``encode`` gets distinct matches and returns (ids, start, length): one array
    of ids, and where in it the ids of each match stand.
    """

    #: Distinct matches remembered; beyond it the memory starts afresh.
    KEPT = 1_000_000

    def __init__(self, encode: Encode):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hash, self._start, self._length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the token ids of all texts in a row, and where each text's ids end."""
        data, begin, end, text = split(texts)
        distinct, first, which = np.unique(SpanHasher(data)(begin, end), return_index=True, return_inverse=True)
        if len(self._hash) + len(distinct) > self.KEPT:
            self._forget()
        fresh = ~np.isin(distinct, self._hash, assume_unique=True)
        if fresh.any():
            raw, at = data.tobytes(), first[fresh]
            ids, start, length = self._encode([raw[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist())])
            known = np.concatenate([self._hash, distinct[fresh]])
            order = np.argsort(known, kind="stable")
            self._hash = known[order]
            self._start = np.concatenate([self._start, start + len(self._ids)])[order]
            self._length = np.concatenate([self._length, length])[order]
            self._ids = np.concatenate([self._ids, ids])
        place = np.searchsorted(self._hash, distinct)[which]
        many = self._length[place]
        ends = np.cumsum(many)
        out = self._ids[np.repeat(self._start[place] - (ends - many), many) + np.arange(many.sum())]
        return out, np.append(0, ends)[np.searchsorted(text, np.arange(len(texts)), side="right")]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def library_encoder(lines: bytes) -> TextEncoder:
    """Leave the merging to the tokenizer library; made once per worker."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, length = array("i"), np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            found = encoding.encode_ordinary(word.decode())
            ids.extend(found)
            length[i] = len(found)
        return np.frombuffer(ids, np.int32), np.cumsum(length) - length, length

    return TextEncoder(encode)
