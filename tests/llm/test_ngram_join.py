"""The similarity join against a comparison of all pairs, on small invented documents."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meridian.llm import ngram_join


def all_pairs(rows):
    """doc_id to (set size, smallest id reachable by links), by brute force."""
    sets = {}
    for doc, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def edited_copies(seed: int):
    """Groups of documents that differ by a few words, plus empty, short and repeated ones."""
    rnd, rows = random.Random(seed), []
    words = [f"w{i}" for i in range(300)]
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.choice([3, 6, 9, 12, 20, 50, 150]))]
        for _ in range(rnd.randrange(1, 9)):
            text = list(base)
            for _ in range(rnd.randrange(0, 1 + max(1, len(base) // 25))):
                text[rnd.randrange(len(text))] = rnd.choice(words)
            rows.append((len(rows), rnd.choice([" ", "\n", "  "]).join(text)))
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a B")]


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 100])
def test_join_finds_the_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = edited_copies(5)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join(spark, docs).collect()}
    assert got == all_pairs(rows)


def test_empty_table_gives_an_empty_result(spark):
    assert ngram_join.join(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("find", [ngram_join.links, ngram_join.links_by_signature])
def test_links_connect_what_similar_pairs_connect(find):
    rows = edited_copies(7)
    sets = [s for s in ngram_join.shingles([(t or "").encode() for _, t in rows]) if len(s)]
    sets = list({ngram_join.set_id(s): s for s in sets}.values())

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    similar = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    ]
    assert groups(find(sets, np.full(len(sets), 2), 80)) == groups(similar)


def test_null_and_repeated_ids_lose_no_links(spark):
    rnd = random.Random(4)
    text = lambda: [rnd.choice("abcdefghij") + str(rnd.randrange(50)) for _ in range(120)]
    first, second, third = text(), text(), text()
    near = lambda words: " ".join([*words[:-1], "other"])
    rows = [(10, " ".join(first)), (10, " ".join(second)), (11, near(second)), (None, " ".join(third)), (3, near(third)), (12, near(first))]
    found = {(r.doc_id, r.n_shingles): r.component_id for r in ngram_join.join(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i, 116] for i in (11, 12, None, 3)] == [10, 10, 3, 3]


def test_shared_ngrams_are_counted_over_all_texts(spark):
    # one passage stands in every text, another in two; equal texts are one set and share nothing with themselves
    passage, pair = " ".join(f"p{i}" for i in range(12)), " ".join(f"q{i}" for i in range(9))
    own = lambda n: " ".join(f"own{n}x{i}" for i in range(20))
    texts = [f"{passage} {own(n)}" + (f" {pair}" if n in (3, 17) else "") for n in range(24)] + [own(99)] * 3 + ["", None]
    found = ngram_join.shared_grams(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), 5, 1000)
    found = {r.set_id: r.shared for r in found.collect()}
    sets = ngram_join.shingles([(t or "").encode() for t in texts])
    held = {}
    for grams in {ngram_join.set_id(s): s for s in sets}.values():
        for gram in grams.tolist():
            held[gram] = held.get(gram, 0) + 1
    want = {ngram_join.set_id(s): sum(held[g] > 1 for g in s.tolist()) for s in sets}
    assert found == {i: n for i, n in want.items() if n}


def test_sets_of_a_large_batch_take_memory_for_a_slice_at_a_time():
    batch = pa.RecordBatch.from_arrays([pa.array([b"some words " * 1000] * 360)], names=["text"])  # 4 MB
    ngram_join.batch_shingles(batch, 5)  # fills the tables that all calls share
    tracemalloc.start()
    try:
        sets = ngram_join.batch_shingles(batch, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(s) for s in sets] == [2] * 360
    assert peak < 20 * batch.nbytes
