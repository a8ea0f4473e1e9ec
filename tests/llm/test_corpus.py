"""Corpus operators against plain versions of themselves, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from meridian.llm import (
    batches, boosting, byte_bpe, fingerprints, licenses, packing, paragraph_dedup, quality_rules, queries, suffix_dedup,
    token_counts, toxicity, units,
)

ODD_TEXTS = [None, "", " ", "  a  b ", "a\n  b\n\n c's 12 ½ \t x", "ß" * 50, "a" * 3000, "\x1c a \x85 c", "it's they'll 's", "世界 hé"]


def documents(spark, texts, start=0):
    rows = [(start + i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return queries.vocabulary("byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_the_library_and_decodes_back(spark, ranks):
    library = tiktoken.Encoding("t", pat_str=units.SPLIT_PATTERN, mergeable_ranks=units.read_ranks(ranks), special_tokens={})
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(rnd.choice("ab cdeé\n' 1!世st") for _ in range(rnd.randrange(80))) for _ in range(500)]
    for row in byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.content) == text.encode()


def test_repeats_go_as_a_plain_search_finds_them(spark):
    rnd = random.Random(2)
    base = "".join(rnd.choice("ab \n") for _ in range(600))
    piece = lambda: base[rnd.randrange(500) :][: rnd.randrange(20, 120)] if rnd.random() < 0.6 else rnd.choice(["x" * 70, "ab" * 40, "é" * 30])
    texts = ["".join(piece() for _ in range(rnd.randrange(6))) for _ in range(150)] + [None]
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    for row in suffix_dedup.remove_repeats(spark, documents(spark, texts)).collect():
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            gone[p : p + 50] |= first[data[p : p + 50]] < row.doc_id
        assert bytes(row._kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert sum(s.end - s.start for s in row._removed) == gone.sum()


def test_a_partly_copied_passage_goes_from_every_place_in_its_document(spark):
    rnd = random.Random(12)
    text = lambda size: "".join(rnd.choice("abcdefgh ") for _ in range(size))
    for size in (50, 64, 90, 300):
        passage = text(size)
        texts = [f"C{passage}D", f"A{passage}B" * 3, f"A{passage}B"]
        kept = suffix_dedup.remove_repeats(spark, documents(spark, texts)).collect()
        # a string that crosses the edge of the passage is new in the second document and old in the third
        assert {r.doc_id: bytes(r._kept).decode() for r in kept} == {0: texts[0], 1: "AB" * 3, 2: ""}


def test_whole_characters_stay_valid(spark):
    texts = ["é" * 40, "xé" + "é" * 40 + "y"]
    kept = suffix_dedup.remove_repeats(spark, documents(spark, texts), whole_characters=True).collect()
    assert {r.doc_id: bytes(r._kept).decode() for r in kept} == {0: texts[0], 1: "xy"}


def test_suffix_order_takes_little_memory_for_strings_that_stand_alone():
    data = np.random.default_rng(1).integers(97, 123, 300_000).astype(np.uint8)
    data[-100:] = data[:100]
    piece = np.repeat(np.arange(300), 1000)
    suffix_dedup.earlier_matches(data, piece, np.arange(300), 50)  # fills the tables that all calls share
    tracemalloc.start()
    try:
        found = suffix_dedup.earlier_matches(data, piece, np.arange(300), 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == list(range(299_900, 299_951))
    assert peak < 55 * len(data)


def test_packing_places_every_piece_once_without_gaps(spark, ranks):
    rnd = random.Random(3)
    texts = [None, "", *(" ".join(rnd.choice(["on", "the", "run", "xyz"]) for _ in range(rnd.randrange(1, 400))) for _ in range(120))]
    rows = sorted(packing.pack(spark, documents(spark, texts), ranks, capacity=128).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = {}
    for row in rows:
        assert row.offset == place.get(row.sequence_id, 0)
        place[row.sequence_id] = row.offset + row.length
    assert max(place.values()) <= 128
    assert len(place) <= 1.03 * sum(r.length for r in rows) / 128 + 1
    library = tiktoken.Encoding("t", pat_str=units.SPLIT_PATTERN, mergeable_ranks=units.read_ranks(ranks), special_tokens={})
    for row in rows:
        ids = np.array([*library.encode_ordinary(texts[row.doc_id] or ""), 2], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())


def test_encoding_a_large_batch_takes_memory_for_a_slice_at_a_time(ranks):
    batch = pa.RecordBatch.from_arrays([pa.array([b"some words " * 1000] * 360)], names=["text"])  # 4 MB
    encoder = units.library_encoder(ranks)
    encoder([b"some words " * 100_000])  # fills the tables that all calls share
    tracemalloc.start()
    try:
        tokens = sum(len(encoder(part.column(0).to_pylist())[0]) for part in batches.slices(batch, 0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens == 360 * len(encoder([b"some words " * 1000])[0])
    assert peak < 30 * batch.nbytes


def test_counts_of_the_quality_rules():
    counts, _ = quality_rules.statistics("a b c a b c\n\nx #$\nx #$\nq".encode())
    assert counts == [11, 13, 4, 1, 6]
    assert quality_rules.statistics(None)[0] == [0, 0, 0, 0, 0]


def test_constrained_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 2))
    y = ((x[:, 0] > 0.5) ^ (rng.random(3000) < 0.05)).astype(float)
    forest = boosting.fit(x[:2000], y[:2000], np.array([1, -1]))
    assert ((forest.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    line = np.c_[np.linspace(0, 1, 200), np.full(200, 0.5)]
    assert (np.diff(forest.score(line)) >= -1e-12).all()
    assert (np.diff(forest.score(line[:, ::-1])) <= 1e-12).all()


def test_lexicon_finds_terms_one_edit_away():
    lexicon = toxicity.Lexicon(["blockhead", "fool", "nitw*"])  # harmless stand-ins for abusive words
    words = {"blockhead": 0, "blokhead": 1, "blocckhead": 1, "blockhaed": 2, "fool": 0, "foal": 2, "nitwits": 0, "nit": 2, "block": 2}
    code, start, end, _ = units.letter_runs([" ".join(words).encode()])
    assert lexicon.edits(code, start, end).tolist() == list(words.values())


def test_toxicity_is_learned_from_labels(spark):
    rnd = random.Random(6)
    plain = [" ".join(rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("lmnrst") for _ in range(60)) for _ in range(400)]
    bad = [t if i % 4 else t.replace(" ", " blockhead ", 1) + " you blockhead" for i, t in enumerate(plain)]
    docs = documents(spark, [*bad, None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and scores[400] < 0.5
    none = toxicity.fit(docs, labels.limit(0))
    assert none.terms == []


def test_licence_notices_are_found_in_place(spark):
    texts = ["one two\nReleased under the MIT licence.\nx", "Licensed under CC BY-NC 4.0.", "the license of a poet", None]
    found = {(r.doc_id, r.first_line, r.license) for r in licenses.scan(documents(spark, texts), least=0.6).collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0")}


def test_licence_texts_and_notices_inside_longer_text_are_found():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT"):
        text = licenses.TEMPLATES[name][-1].strip()
        assert [hit[2] for hit in matcher.scan(f"A tool for sums.\n\n{text}\n\nThe end of it.")] == [name]
    inside = "One more thing to say here, before all else. Licensed under the Apache License, Version 2.0. And then it goes on for long."
    assert matcher.scan(f"x\n{inside}") == [(1, 1, "Apache-2.0", 1.0)]
    wrapped = "# Sums of vectors, and more\n# This work is licensed under the GNU General\n# Public License, version 3.\n# Call it with two files and a name"
    assert matcher.scan(wrapped) == [(1, 2, "GPL-3.0", 1.0)]


def test_section_tokens_add_up_and_boundaries_follow_the_larger_share(spark, ranks):
    assert token_counts.attribute(np.array([4, 6, 9]), np.array([3, 8, 9])).tolist() == [0, 1, 1]
    texts = ["one\n\n\ntwo three\n", "no break", "", None]
    rows = token_counts.section_tokens(documents(spark, texts), ranks).collect()
    whole = {r.doc_id: len(r.token_ids) for r in byte_bpe.encode(documents(spark, texts), ranks).collect()}
    assert {i: sum(r.n_tokens for r in rows if r.doc_id == i) for i in whole} == whole


def test_near_equal_paragraphs_of_other_documents_are_reported(spark):
    rnd = random.Random(8)
    line = [f"w{rnd.randrange(1000)}" for _ in range(80)]
    other = " ".join(f"v{rnd.randrange(1000)}" for _ in range(30))
    texts = [" ".join(line), f"{other}\n{' '.join([*line[:79], 'x'])}", other.replace("v", "u"), None, ""]
    found = [(r.doc_id, r.paragraph, r.kept_doc_id) for r in paragraph_dedup.repeated_paragraphs(spark, documents(spark, texts)).collect()]
    assert found == [(1, 1, 0)]


def test_passages_copied_into_longer_paragraphs_are_reported(spark):
    rnd = random.Random(13)
    words = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    signs = lambda n: "".join(chr(rnd.randrange(0x4E00, 0x9F00)) for _ in range(n))
    passage, chinese, line = words(50), signs(50), signs(80)
    texts = [f"{words(70)} {passage} {words(90)}", f"short\n{words(85)} {passage} {words(60)}", signs(70) + chinese + signs(40), signs(90) + chinese, line, line]
    found = paragraph_dedup.repeated_paragraphs(spark, documents(spark, texts)).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id, r.start is None) for r in found} == {(1, 1, 0, False), (3, 0, 2, False), (5, 0, 4, True)}
    for row in found:
        if row.start is not None:
            assert texts[row.doc_id].split("\n")[row.paragraph][row.start :][: row.n_chars] in texts[row.kept_doc_id]


def test_fingerprints_tell_edits_from_other_texts(spark):
    rnd = random.Random(9)
    texts = [" ".join(f"w{rnd.randrange(2000)}" for _ in range(200)) for _ in range(300)]
    texts[7] = texts[3]
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(spark, documents(spark, [*texts, None, ""])).collect()}
    assert rows[7].fingerprint == rows[3].fingerprint
    assert np.mean([rows[i].near_edited for i in range(300)]) > 0.3 > 0.1 > np.mean([rows[i].near_next for i in range(300)])
    assert rows[0].edited_sha256 == hashlib.sha256((texts[0][: len(texts[0]) - len(texts[0]) // 4] + texts[1][: len(texts[0]) // 4]).encode()).hexdigest()


def test_fingerprints_are_compared_as_one_row_per_document(spark):
    texts = ["red green blue", "red green blue", "green pink", "pink blue grey", "grey red"]
    near = fingerprints.edited_likeness(spark, documents(spark, texts))
    # no row per part of a fingerprint is left to be joined or grouped
    assert "Aggregate" not in near._jdf.queryExecution().optimizedPlan().toString()
    sides = {False: {(1, 0): 7, (1, 3): -5, (2, 3): 9}, True: {(1, 0): 7, (1, 3): 5, (1, 15): -1}}
    prints = [(1, changed, *place, value) for changed, parts in sides.items() for place, value in parts.items()]
    rows = fingerprints.gathered(spark.createDataFrame(prints, "doc_id long, changed boolean, level int, subset int, print int"))
    row = fingerprints.with_likeness(rows, "near", "own", "edited").withColumn("text", fingerprints.written("own")).first()
    assert (row.near, row.text) == (1 / 3, "1.0:00000007 1.3:fffffffb 2.3:00000009")


def test_shuffle_files_of_a_stored_table_are_freed(spark, tmp_path):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    batches.stored(spark, spark.range(1000).repartition(3, "id"), str(tmp_path), "ids")
    made = shuffled() - before
    batches.free_shuffles(spark)
    waited = time.monotonic() + 10
    while made & shuffled() and time.monotonic() < waited:
        time.sleep(0.2)
    assert made and not made & shuffled()


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, small_dir).columns == docs.columns
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
