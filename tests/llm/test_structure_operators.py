"""Packing by powers of two, periodic runs and conversation repair on small made-up rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurelake.llm import binary_packing, conversations, packing, repetitions

DOCUMENT = "doc_id long, text string, length string, runs string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", None) for i, t in enumerate(texts)], DOCUMENT)


def test_binary_sequences_hold_each_document_once(spark):
    texts = ["", None, "one two three", "<|endoftext|>x <|endo", "日本語 🎉 é", "aaaa " * 300, " \n\t " * 40, "word " * 63]
    docs = documents(spark, texts)
    rows = binary_packing.binary_sequences(docs.union(docs.filter("doc_id = 2")), size=64).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: (r.start, r.sequence_id))[:: 2 if i == 2 else 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert [r.piece for r in pieces] == list(range(len(pieces))) and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
        assert all(r.length in (1, 2, 4, 8, 16, 32, 64) and r.offset == 0 for r in pieces)
        assert sum(r.length < 64 for r in pieces) == (len(ids) % 64).bit_count()
    # sequences are numbered by bucket, the shorter ones first, without gaps
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    assert [r.length for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(r.length for r in rows)
    for n in {r.length for r in rows}:
        places = sorted(r.bucket_place for r in rows if r.length == n)
        assert places == list(range(len(places)))
    assert binary_packing.binary_sequences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        binary_packing.binary_sequences(docs, size=60)


def test_a_million_blanks_are_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " " * 1_200_000 + "x"
    assert binary_packing.encoder(path).encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def direct_runs(words: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Every stretch is tried with every period, the smallest first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        for start in range(len(words) - period):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            grows = start and words[start - 1] == words[start - 1 + period]
            if end - start >= max(shortest, 3 * period) and not grows:
                found.setdefault((start, end), period)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_a_direct_search():
    rng = np.random.default_rng(5)
    total = 0
    for _ in range(150):
        texts = []
        for n in rng.integers(0, 60, 3):
            words = rng.integers(0, rng.integers(1, 5), n)
            start, period = rng.integers(0, n + 1), rng.integers(1, 9)
            texts.append([int(w if i < start else words[start + (i - start) % period]) if start + period <= n else int(w) for i, w in enumerate(words)])
        sizes = [len(t) for t in texts]
        got = repetitions.find_runs(np.array(sum(texts, []), "i8"), np.repeat(np.arange(3), sizes), 6, 3).tolist()
        before = np.cumsum([0, *sizes])
        want = [[s + b, n, p] for t, b in zip(texts, before, strict=False) for s, n, p in direct_runs(t, 6)]
        assert got == want
        total += len(want)
    assert total > 100


def test_texts_lose_what_runs_repeat(spark):
    texts = ["start " + "a b c " * 10 + "end", "a\tb\n" * 12, "x " * 23, "é " * 24, "", " \n ", None, "a b c"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in repetitions.periodic_runs(docs).collect()}
    assert [tuple(r) for r in got[0].runs] == [(1, 30, 3)] and got[0].collapsed == "start a b c end" and got[0].n_words == 32
    assert [tuple(r) for r in got[1].runs] == [(0, 24, 2)] and got[1].collapsed == "a b"
    assert got[2].runs == [] and got[3].collapsed == "é"
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (4, 5, 6)] == [(0, [], "")] * 3
    assert got[7].collapsed == "a b c"
    assert repetitions.periodic_runs(docs.limit(0)).count() == 0


# made-up chat turns: conv_id, turn, role, text and a column that clashes with an internal name
TURNS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
    (2, 0, "user", "Hello?", "x"), (2, 0, "user", "Hello?", "x"), (2, 4, "assistant", "It is", None),
    (3, None, "assistant", "First.", None), (3, 1, None, None, None), (3, 2, "user", "Why?", None),
    (None, 0, "tool", "42.", None), (None, 1, "assistant", "It is 42.", None),
    (4, 0, "user", " \n", None),
]


def test_conversations_are_repaired_at_least_cost(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, place string")
    repair = conversations.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repair.summary.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 2, 7, "IKDKI"),
        None: (0, 0, 0, 0, 1, 2, "RK"), 4: (0, 1, 0, 0, 0, 3, "D"),
    }
    kept = sorted(repair.turns.collect(), key=lambda r: (r.conv_id or 0, r.position))
    assert [tuple(r) for r in kept if r.conv_id == 3] == [(3, 0, "user", ""), (3, 1, "assistant", "First."), (3, 2, "user", "Why?"), (3, 3, "assistant", "")]
    assert [tuple(r)[1:] for r in kept if r.conv_id is None] == [(0, "user", "42."), (1, "assistant", "It is 42.")]
    assert [r.role for r in kept if r.conv_id == 2] == ["user", "assistant"] and not [r for r in kept if r.conv_id == 4]
    none = conversations.repair_conversations(turns.limit(0))
    assert none.summary.count() == none.turns.count() == 0


def test_a_conversation_in_many_segments_is_repaired_as_one(spark):
    rng = np.random.default_rng(2)
    roles, endings = ["system", "user", "assistant", "tool"], [".", "", "!"]
    rows = [(i % 3 // 2, i, str(rng.choice(roles)), f"Turn {rng.integers(0, 200)}{rng.choice(endings)}") for i in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    results = []
    for size in ("10000", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            repair = conversations.repair_conversations(turns)
            results.append((sorted(map(tuple, repair.summary.collect())), sorted(map(tuple, repair.turns.collect()))))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1]
    lengths = repair.turns.groupBy("conv_id").agg(F.max("position") + 1, F.count("*")).collect()
    assert all(r[1] == r[2] for r in lengths)


def test_packing_encodes_few_texts_at_a_time():
    class OneIdEach:
        def encode(self, texts):
            assert sum(len(t) for t in texts.to_pylist()) <= 1 << 20
            return np.arange(len(texts), dtype="i4"), np.arange(len(texts) + 1)

    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": ["word " * 20_000] * 100})
    found = pa.Table.from_batches(packing.token_pieces(iter([texts]), OneIdEach(), 8, 0))
    assert found["doc_id"].to_pylist() == list(range(100)) and set(found["length"].to_pylist()) == {2}
