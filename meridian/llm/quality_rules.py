"""Quality rules: fixed counts for every document, then boosted trees over its statistics.

Each document gets exact counts (words, symbols, repeated lines, repeated
three-word windows). Two base rules reject the obvious junk; the rest is judged
by gradient-boosted trees fitted on labelled documents. More symbols, repeated
lines or repeated words can only lower a document's score.

Null texts count as empty; an empty text has no words and fails the base rules.
Without usable labels every document that passes the base rules is kept.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meridian.llm import boosting
from meridian.llm.batches import keep_texts, labelled_sample, map_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: Name of each statistic the trees see, and the only direction it may move the score (0: either).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "repeat_line_share": -1, "repeat_word_share": -1,
    "upper_share": 0, "digit_share": 0, "mark_share": 0, "distinct_word_share": 0, "words_per_line": 0,
}
_UPPER, _DIGITS, _SPACES = slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and the ``FEATURES`` of one UTF-8 text."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars = int(len(text) - seen[128:192].sum() - seen[_SPACES].sum())
    symbols = int(seen[list(SYMBOLS)].sum())
    full = [line for line in lines if line.strip()]
    repeat_lines = len(full) - len(set(full))
    repeat_words = _repeated_words(words)
    n, chars = max(1, len(words)), max(1, word_chars)
    return (
        [len(words), word_chars, symbols, repeat_lines, repeat_words],
        [
            np.log1p(len(words)), word_chars / n, symbols / chars, repeat_lines / max(1, len(full)), repeat_words / n,
            seen[_UPPER].sum() / chars, seen[_DIGITS].sum() / chars, seen[_MARKS].sum() / chars,
            len(set(words)) / n, n / max(1, len(full)),
        ],
    )


def _repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(windows) + shift] |= again
    return int(covered.sum())


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def fit_rules(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> boosting.Forest:
    """Fit the trees on at most ``limit`` documents that ``labels`` marks with quality 0 or 1."""
    schema = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    sample = labelled_sample(docs, labels, "quality", limit)

    def features():
        return lambda texts: [[statistics(t)[1] for t in texts]]

    rows = map_texts(sample, features, schema, id_col="label").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, rows["label"]])  # the same trees whatever order the rows arrive in
    return boosting.fit(x[order], rows["label"].to_numpy(float)[order], np.array(list(FEATURES.values())))


def _judge(texts: list[bytes | None], forest: boosting.Forest, least: float):
    both = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in both], np.int64).reshape(-1, len(COUNTS))
    score = forest.score(np.array([f for _, f in both], float).reshape(-1, len(FEATURES)))
    failed = base_failed(counts)
    return counts, failed, score, ~failed & (score >= least)


def quality_report(docs: DataFrame, forest: boosting.Forest, least: float = 0.5) -> DataFrame:
    """Per document: doc_id, the counts, base_failed, quality_score (0 to 1) and kept."""
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField("base_failed", T.BooleanType()), T.StructField("quality_score", T.DoubleType()),
           T.StructField("kept", T.BooleanType())]
    )

    def make():
        def judge(texts):
            counts, failed, score, kept = _judge(texts, forest, least)
            return [*counts.T, failed, score, kept]

        return judge

    return map_texts(docs, make, schema)


def keep_good(docs: DataFrame, forest: boosting.Forest, least: float = 0.5) -> DataFrame:
    """The documents that pass the base rules and the trees, all columns unchanged."""
    return keep_texts(docs, lambda: lambda texts: _judge(texts, forest, least)[3])
