"""Secrets in texts: known forms by pattern, and unknown ones because they read like random strings.

Patterns find assigned passwords and keys, access key ids and long hexadecimal
strings. Any other long run of key characters is scored by two Markov models of
characters: one of random strings, one of ordinary identifiers. The logarithm of
how much likelier the first makes it decides.

Both models learn from the texts themselves. Matches of the patterns are samples
of random strings. Samples of identifiers are runs that fall into readable parts
(words, capitals, numbers) of three characters or more on average. All texts are
counted, and the counts take one fixed-size table per model. Random strings over
letters that no known secret in the texts shows are found less often.

Null and empty texts hold no secrets, and without any samples both models are
uniform and add nothing. Repeated rows each get their result, and other columns
are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm.batches import map_texts, slices

KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Shortest value of an assignment, and shortest run that the models judge, with its fewest different characters.
LEAST_VALUE, LEAST_RUN, LEAST_VARIETY = 6, 16, 8

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

#: A model's table: rows for the character before (the last row for none), columns for the character.
SIZE = len(_ALPHABET)
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(SIZE)

#: Tasks that add up the tables of all others; each hands one row to the caller.
MERGED = 8

#: Samples' worth of a uniform spread that every row of a model starts with.
PRIOR = 20.0


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every match of the patterns, in order; places count characters."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def other_runs(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, run) of the long runs of key characters that no known secret overlaps."""
    runs, at = [], 0
    for m in _RUN.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, _, end, _ in known[at:][:4]):
            runs.append((m.start(), m.end(), m[0]))
    return runs


def readable(run: str) -> bool:
    """Whether a run falls into words, capitals and numbers of three characters or more on average."""
    return len(_PART.findall(run)) * 3 <= len(run)


def steps(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(step, run): table places of all characters of all runs in a row, and the number of the run each belongs to."""
    data = _CODE[np.frombuffer("".join(runs).encode(), np.uint8)]
    size = np.array([len(r) for r in runs], np.int64)
    before = np.append(SIZE, data)[: len(data)]
    before[(np.cumsum(size) - size)] = SIZE
    return before * SIZE + data, np.repeat(np.arange(len(runs)), size)


def count_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """identifiers, secrets: tables of how often each character follows another in the samples of either kind.

    At most ``MERGED`` rows, whose sums cover all texts.
    """
    result = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("identifiers", "secrets")])

    def row(tables: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([t], pa.list_(pa.int64())) for t in tables], names=result.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, (SIZE + 1) * SIZE), np.int64)
        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                samples = ([], [])
                for text in part.column(0).to_pylist():
                    text = (text or b"").decode(errors="replace")
                    known = known_secrets(text)
                    # the runs inside a value, without dots and the like between them
                    samples[1].extend(run for *_, value in known for run in re.findall(r"[A-Za-z0-9+/_=-]+", value))
                    samples[0].extend(run for *_, run in other_runs(text, known) if readable(run))
                for table, runs in zip(tables, samples):
                    if runs:
                        table += np.bincount(steps(runs)[0], minlength=len(table))
        yield row(tables)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, (SIZE + 1) * SIZE), np.int64)
        for batch in batches:
            tables += [column.flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0) for column in batch.columns]
        yield row(tables)

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, result).repartition(MERGED).mapInArrow(add_up, result)


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random string over identifier, of each step; ``samples`` as ``count_samples`` gives them."""
    counts = np.zeros((2, (SIZE + 1) * SIZE))
    for row in samples.collect():
        counts += [row.identifiers, row.secrets]
    counts = counts.reshape(2, SIZE + 1, SIZE)
    spread = (counts + PRIOR / SIZE) / (counts.sum(axis=2, keepdims=True) + PRIOR)
    return (np.log(spread[1]) - np.log(spread[0])).ravel()


def random_runs(text: str, known: list, ratio: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the runs whose log-likelihood ratio reaches ``least``."""
    runs = [r for r in other_runs(text, known) if len(set(r[2])) >= LEAST_VARIETY]
    if not runs:
        return []
    step, run = steps([r for *_, r in runs])
    score = np.bincount(run, ratio[step])
    return [(start, 3, end) for (start, end, _), s in zip(runs, score.tolist()) if s >= least]


def find(docs: DataFrame, ratio: np.ndarray, least: float = 10.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``secrets``: array of (kind, start, end) by start, then kind; see ``KINDS``.

    Places count characters, the end is exclusive. ``ratio`` comes from ``fit``.
    A run of key characters is added from a log-likelihood ratio of ``least`` on.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def make():
        def search(texts):
            column = []
            for text in texts:
                text = (text or b"").decode(errors="replace")
                known = known_secrets(text)
                spans = sorted([(a, k, b) for a, k, b, _ in known] + random_runs(text, known, ratio, least))
                column.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            return [column]

        return search

    return map_texts(docs, make, T.StructType([T.StructField("secrets", T.ArrayType(span))]), id_col, text_col, 1 << 20)
