"""Tokens per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has. Here each
document is encoded once, its tokens are joined to the sections by their place
in the text, and a token that crosses a boundary goes to the section that holds
most of its bytes (the earlier one on a tie). Sections that cover the text thus
share out exactly the document's tokens.

Null and empty texts have one empty section without tokens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm.batches import map_texts
from meridian.llm.units import library_encoder, read_ranks


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; the last section ends with the text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Number of the section each token goes to; both arrays hold ascending ends over the same text."""
    start = np.append(0, token_ends)[:-1]
    first = np.searchsorted(section_ends, start, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    best = first.copy()
    for token in np.flatnonzero(first != last):
        edges = np.clip(np.append(start[token], section_ends[first[token] : last[token] + 1]), None, token_ends[token])
        best[token] += np.diff(edges).argmax()
    return best


def section_tokens(docs: DataFrame, vocabulary: bytes, section_ends: Callable[[bytes], np.ndarray] = line_ends) -> DataFrame:
    """doc_id, section (from 0), n_bytes and n_tokens for each section that ``section_ends`` finds."""
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("n_bytes", longs), T.StructField("n_tokens", longs)])

    def make():
        encoder = library_encoder(vocabulary)
        ranks = read_ranks(vocabulary)
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            size[rank] = len(token)

        def count(texts):
            texts = [t or b"" for t in texts]
            ids, ends = encoder(texts)
            sizes, tokens, start = [], [], 0
            for text, end in zip(texts, ends):
                sections = section_ends(text)
                owner = attribute(np.cumsum(size[ids[start:end]]), sections)
                sizes.append(np.diff(sections, prepend=0))
                tokens.append(np.bincount(owner, minlength=len(sections)))
                start = end
            return [sizes, tokens]

        return count

    each = map_texts(docs, make, schema).select("doc_id", "n_bytes", F.posexplode("n_tokens").alias("section", "n_tokens"))
    return each.select("doc_id", "section", F.col("n_bytes")[F.col("section")].alias("n_bytes"), "n_tokens")
