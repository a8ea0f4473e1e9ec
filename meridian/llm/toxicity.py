"""Score documents for abuse by a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: words and word beginnings that
stand in many different contexts in toxic documents and hardly ever in clean
ones. Words within one edit of a term are found by running Levenshtein automata
on the lexicon's trie; the combined states are worked out once and remembered,
so most words are dismissed after a few letters. A hit between quotation marks
counts as a quotation, any other as abuse, and a logistic model turns the counts
into a score.

Null and empty texts have no hits and get the score of clean documents. Without
usable labels the lexicon is empty and every document gets the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meridian.llm.batches import keep_texts, labelled_sample, map_texts
from meridian.llm.hashing import SpanHasher, mix
from meridian.llm.units import letter_runs

#: Lengths of word beginnings that may become terms, and the shortest whole word that may be misspelled.
STEMS, MISSPELLED = range(4, 8), 5

#: Characters on either side of a hit in which quotation marks are looked for.
WINDOW, QUOTES = 80, [ord(c) for c in "\"“”„«»"]

FEATURES = 4


class Lexicon:
    """Terms in a trie, searched with up to one edit; a term ending in '*' is a word beginning, matched exactly."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[int, int]] = [{}]
        self._whole, self._stem = {}, set()
        for term in terms:
            node, text = 0, term.rstrip("*")
            for letter in map(ord, text):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            if term.endswith("*"):
                self._stem.add(node)
            else:
                self._whole[node] = 1 if len(text) >= MISSPELLED else 0
        letters = sorted({c for row in self._children for c in row})
        self._letters = [-1, *letters]
        self._column = np.zeros(0x110000, np.int16)  # 0: a letter that no term has
        self._column[letters] = np.arange(1, len(letters) + 1)
        self._known: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._next = np.full((256, len(self._letters)), -1, np.int32)
        self._accept = np.full((256, 2), 2, np.int8)
        self._dead = self._state(set())
        self._start = self._state({(0, 0)})

    def _state(self, items: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits), to which nodes are added that skipping a letter reaches."""
        items = items | {(child, 1) for node, edits in items if not edits for child in self._children[node].values()}
        key = frozenset(i for i in items if not (i[1] and (i[0], 0) in items))
        if key not in self._known:
            self._known[key] = number = len(self._sets)
            self._sets.append(key)
            if number == len(self._next):
                self._next = np.vstack([self._next, np.full_like(self._next, -1)])
                self._accept = np.vstack([self._accept, np.full_like(self._accept, 2)])
            self._accept[number, 0] = min((e for n, e in key if e <= self._whole.get(n, -1)), default=2)
            self._accept[number, 1] = 0 if any(n in self._stem and not e for n, e in key) else 2
        return self._known[key]

    def _step(self, state: int, column: int) -> None:
        letter, after = self._letters[column], set()
        for node, edits in self._sets[state]:
            if letter in self._children[node]:
                after.add((self._children[node][letter], edits))
            if not edits:
                after |= {(node, 1), *((child, 1) for child in self._children[node].values())}
        found = self._state(after)
        self._next[state, column] = found

    def edits(self, code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each word ``code[start:end]``: 0 if it is a term or begins with one, 1 if one edit away, else 2."""
        state, best = np.full(len(start), self._start), np.full(len(start), 2, np.int8)
        live, at = np.arange(len(start)), 0
        while len(live := live[start[live] + at < end[live]]):
            column = self._column[code[start[live] + at]]
            new = self._next[state[live], column]
            if (new < 0).any():
                for s, c in set(zip(state[live][new < 0].tolist(), column[new < 0].tolist())):
                    self._step(s, c)
                new = self._next[state[live], column]
            state[live] = new
            best[live] = np.minimum(best[live], self._accept[new, 1])
            live, at = live[new != self._dead], at + 1
        return np.minimum(best, self._accept[state, 0])


@dataclass
class Model:
    """The lexicon's terms and the logistic model over ``features``."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def scorer(self):
        lexicon = Lexicon(self.terms)
        return lambda texts: _sigmoid(features([t or b"" for t in texts], lexicon) @ self.weights + self.bias)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """Per text: exact, misspelled and quoted hits (logarithms), and hits per hundred words."""
    code, start, end, text = letter_runs(texts)
    edits = lexicon.edits(code, start, end)
    hit = np.flatnonzero(edits < 2)
    marks = np.append(0, np.cumsum(np.isin(code, QUOTES)))
    before = marks[start[hit]] - marks[np.maximum(start[hit] - WINDOW, 0)]
    after = marks[np.minimum(end[hit] + WINDOW, len(code))] - marks[end[hit]]
    kind = np.where((before > 0) & (after > 0), 2, edits[hit])
    counts = np.bincount(text[hit] * 3 + kind, minlength=3 * len(texts)).reshape(-1, 3)
    words = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    return np.c_[np.log1p(counts), 100 * counts.sum(axis=1) / words]


def fit(docs: DataFrame, labels: DataFrame, limit: int = 5_000) -> Model:
    """Learn terms and weights from at most ``limit`` documents that ``labels`` marks as toxic 0 or 1."""
    rows = labelled_sample(docs, labels, "toxic", limit).select("label", "text").toPandas().fillna({"text": ""})
    rows = rows.sort_values(["label", "text"])
    texts, toxic = [t.encode() for t in rows["text"]], rows["label"].to_numpy(float)
    parts = [texts[i : i + 500] for i in range(0, len(texts), 500)]
    terms = learn_terms([t for t, bad in zip(texts, toxic) if bad], [t for t, bad in zip(texts, toxic) if not bad])
    lexicon = Lexicon(terms)
    x = np.concatenate([features(p, lexicon) for p in parts]) if parts else np.zeros((0, FEATURES))
    return Model(terms, *_logistic(x, toxic))


def learn_terms(
    toxic: list[bytes], clean: list[bytes], most: int = 500, contexts: int = 4, texts: int = 3, share: float = 0.9
) -> list[str]:
    """Words and word beginnings (marked '*') that tell toxic texts from clean ones.

    A term needs ``contexts`` different words before it in toxic texts, so that
    copies of one text don't count again. It must stand in ``texts`` toxic texts,
    which make up ``share`` of all texts with it when both classes weigh alike.
    """
    if not toxic or not clean:
        return []
    code, start, end, owner = letter_runs(toxic)
    term, word, length = _terms(code, start, end)
    whole = SpanHasher(code)(start, end)
    before = np.append(np.uint64(0), whole[:-1])
    _, pairs = np.unique(mix(term ^ mix(before[word])), return_index=True)
    known, varied = np.unique(term[pairs], return_counts=True)
    bad = _texts_with(known, term, owner[word])
    fit = (varied >= contexts) & (bad >= texts)
    known, bad = known[fit], bad[fit]
    good = np.zeros(len(known), np.int64)
    for i in range(0, len(clean), 500):
        letters, s, e, o = letter_runs(clean[i : i + 500])
        t, w, _ = _terms(letters, s, e)
        good += _texts_with(known, t, o[w])
    weight = len(clean) / len(toxic)
    fit = bad * weight >= share * (bad * weight + good + 1)
    _, first = np.unique(term, return_index=True)
    first = first[np.isin(term[first], known[fit])]
    rated = []
    for n, i in zip(bad[fit], first):
        at, size = start[word[i]], length[i]
        text = "".join(map(chr, code[at : at + size]))
        rated.append((-n, at + size < end[word[i]], size, text))
    chosen: list[str] = []
    stems: set[str] = set()
    for _, stem, _, text in sorted(rated):
        if len(chosen) < most and not any(text[:k] in stems for k in STEMS):
            chosen.append(text + "*" * bool(stem))
            if stem:
                stems.add(text)
    return chosen


def _terms(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, word, length) of each word of three letters or more and of its beginnings."""
    hashes, size = SpanHasher(code), end - start
    found = []
    for length in (0, *STEMS):
        word = np.flatnonzero(size > (length or 2))
        own = np.full(len(word), length) if length else size[word]
        found.append((hashes(start[word], start[word] + own) ^ np.uint64(length > 0), word, own))
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts_with(known: np.ndarray, term: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """In how many texts each of the sorted ``known`` terms stands."""
    place = np.minimum(np.searchsorted(known, term), max(0, len(known) - 1))
    there = known[place] == term if len(known) else np.zeros(len(term), bool)
    pairs = np.unique(place[there].astype(np.int64) << 32 | owner[there])
    return np.bincount(pairs >> 32, minlength=len(known))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton steps."""
    z = np.c_[x, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    for _ in range(30):
        p = _sigmoid(z @ w)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) per document."""

    def make():
        run = model.scorer()
        return lambda texts: [run(texts)]

    return map_texts(docs, make, T.StructType([T.StructField("score", T.DoubleType())]))


def keep_clean(docs: DataFrame, model: Model, below: float = 0.5) -> DataFrame:
    """The documents that score under ``below``, all columns unchanged."""

    def make():
        run = model.scorer()
        return lambda texts: run(texts) < below

    return keep_texts(docs, make)
