"""Text operators on small rows made up for these tests, odd ones included."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from featurelake.llm import languages, licenses, lines, packing, sharding, simhash, tokens, toxicity
from featurelake.llm.letters import text_keys

SCHEMA = "doc_id long, text string, lang string, lines string"
ODD_TEXTS = [
    "", " \n\t", "It's a test, isn't it?", "Σίσυφος ΟΔΟΣ Σ", "İstanbul é é ÀÉ x² ½", "<|endoftext|>x <|startoftext|><|endo",
    "a\x1cb\x85c　d", "日本語テキスト 🎉👍🏼", "aaaa" * 3000, "``''!!!???...</w> < / w >", "aaa aaaa aaaaa", "1234 १२३ Ⅷ ñññç",
]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "extra") for i, t in enumerate(texts)], SCHEMA)


def test_encoding_equals_the_library(spark):
    path = tokens.default_vocabulary()
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in tokens.token_digests(documents(spark, [*ODD_TEXTS, None])).collect()}
    assert len(got) == len(ODD_TEXTS) + 1
    for i, text in enumerate([*ODD_TEXTS, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == want, text[:40]


def test_fragments_of_a_batch_don_t_depend_on_each_other():
    codec = tokens.codec(tokens.default_vocabulary())
    ids, offsets = codec.encode(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert codec.encode(pa.array([text]))[0].tolist() == ids[offsets[i] : offsets[i + 1]].tolist()


@pytest.mark.parametrize("rows", [0, 1, 40, 3000])
def test_planned_sequences_use_every_piece_once(rows):
    lengths = np.minimum(np.random.default_rng(rows).lognormal(6, 1, rows).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    used = np.zeros_like(counts)
    plan = packing.plan_sequences(counts)
    for pieces, repeats in plan:
        assert sum(pieces) <= 2048 and repeats > 0
        np.add.at(used, pieces, repeats)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= lengths.sum() / 2048 * 1.02 + 2


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = documents(spark, ["word " * n for n in (0, 1, 5, 5, 5, 30, 70)] + [None])
    rows = packing.packed_documents(docs.union(docs.limit(2)), size=32).collect()
    assert sum(r.length for r in rows) == 116 + 8 + 2 + 1
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 32
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_fingerprints_follow_their_definition(spark):
    texts = ["", "One", "one TWO\tthree", "É É a b c d e f a b c d", "x y " * 400, None]
    got = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert got[i] == f"{bits:016x}"


@pytest.mark.parametrize("crowded", [8192, 20])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", crowded)
    rng = np.random.default_rng(3)
    prints = set(rng.integers(0, 2**63, 100, dtype="u8").tolist())
    for value in list(prints)[:15]:
        for _ in range(25):  # chains of copies that drift apart
            for bit in rng.integers(0, 64, rng.integers(1, 7)):
                value ^= 1 << int(bit)
            prints.add(value)
    prints = np.array(sorted(prints), "u8").view("i8")
    nodes = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    near = np.bitwise_count(prints.view("u8")[:, None] ^ prints.view("u8")) <= 4
    want = np.arange(len(prints))
    while (want != (least := np.where(near, want, len(want)).min(1))).any():
        want = least
    found = dict(simhash.components(simhash.fingerprint_links(nodes, 4)).collect())
    got = [found.get(int(p), int(p)) for p in prints]
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want.tolist(), strict=True)))


def test_repeated_windows_go_where_they_come_again(spark):
    rows = [
        (1, "A\nB\nC\nD", None, "x"), (2, "x\nA\nB\nC\nD\ny", None, "x"), (3, "q\nq\nq\nq\nq", None, None), (4, None, None, None),
        (5, "A\nB", None, None), (6, "\n\n\n\n", None, None), (1, "A\nB\nC\nD", None, "x"), (None, "x\nA\nB\nC", None, None),
    ]
    cut = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert cut.columns == ["doc_id", "text", "lang", "lines", "line_dedup"]
    got = sorted(((r.doc_id or 0, r.text) for r in cut.collect()), key=str)
    want = [(1, "A\nB\nC\nD"), (1, "A\nB\nC\nD"), (2, "x\ny"), (3, "q\nq\nq"), (4, None), (5, "A\nB"), (6, "\n\n\n\n"), (0, "")]
    assert got == sorted(want, key=str)


def test_repeated_sentences_go_from_within_lines(spark):
    passage = ["The ferry leaves the northern pier at dawn.", "Nobody on the island owns a clock.", 'They say "the tide is enough."']
    common = "Yes. Of course. Thank you."
    texts = [
        f"A first line opens this text. {' '.join(passage)} It ends in its own way, though.",
        f"Another text begins quite differently. {' '.join(passage)} Its last sentence stays as well.",
        f"One more beginning that is new.\n{passage[0]}\n\n{passage[1]} {passage[2]} Here it goes on for a while.",
        f"Clean text with a common phrase. {common} The rest of it is found nowhere else.",
        f"Other clean text that has the phrase. {common} This end, too, is its own.\n{passage[1]} {passage[0]}",
        f"{' '.join(passage)}",
    ]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got[0] == texts[0] and got[3] == texts[3] and got[4] == texts[4]
    assert got[1] == "Another text begins quite differently. Its last sentence stays as well."
    assert got[2] == "One more beginning that is new.\nHere it goes on for a while."
    assert got[5] == ""


def test_shards_are_even_and_rarely_move(spark):
    docs = documents(spark, ["é"] * 1000)
    rows = sharding.shard_documents(docs, 7).collect()
    slots = {}
    for r in rows:
        assert r.size == 10
        slots.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in slots.values()} == {142, 143}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r.doc_id: r.shard for r in rows}
    after = sharding.shard_documents(docs, 8).collect()
    assert sum(before[r.doc_id] != r.shard for r in after) < 450
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = ["All rights reserved. ALL rights, reserved", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "rights all reserved", None]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (6, 2, 0, 3, "reserved")
    assert (got[1].base_labels, got[1].labels, got[1].first_word) == ("cc-by", "cc-by,cc-by-nc", 2)
    assert (got[2].base_labels, got[2].labels, got[2].n_base) == ("", "mit", 0)
    assert (got[3].labels, got[3].score, got[4].n_words) == ("", 0.0, 0)


def test_licences_are_known_by_their_usual_names_and_bodies(spark):
    texts = {
        "Licensed under the MIT License": "mit", "MIT License\n\nCopyright (c) A. Nobody": "mit", "Apache License 2.0": "apache-2.0", "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.": "mit",
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 3 of the License": "gpl,gpl-3.0",
        "This is GPLv2 code": "gpl-2.0", "GNU Lesser General Public License": "gpl,lgpl", "Mozilla Public License Version 2.0": "mpl-2.0",
        "Redistributions of source code must retain the above copyright notice, this list": "bsd", "a 3-clause BSD text": "bsd",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "We commit to a licence for fishing, version 2.0": "", "apache helicopters need a license": "",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_licence_places_equal_a_direct_search():
    rng = np.random.default_rng(6)
    known = sorted({w for text in [*licenses.PHRASES, *(t for _, t, _ in licenses.NOTICES)] for w in text.split()})
    index = licenses.NoticeIndex({w.encode(): float(r) for w, r in zip(known, rng.random(len(known)) * 5 + 0.1, strict=True)})
    templates = [*licenses.PHRASES, *(t for _, t, _ in licenses.NOTICES)]
    labels = 0
    for _ in range(200):
        parts = [str(rng.choice(templates if rng.random() < 0.4 else known)) for _ in range(rng.integers(0, 12))]
        text = " ".join(p if rng.random() < 0.8 else p.partition(" ")[2] for p in parts)
        words = text.split()
        n, places, base, more, best = index.scan(text.encode())
        want = sorted(i for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert (n, sorted(places)) == (len(words), want)
        found = set()
        for label, template, fixed, weight, phrase, _ in index.templates:
            for start in range(-len(template), len(words)):
                at = {i: words[start + i].encode() for i in range(len(template)) if 0 <= start + i < len(words)}
                whole = all(at.get(k + i) == w for k, key in fixed for i, w in enumerate(key))
                if whole and sum(index.rarity[w] for i, w in enumerate(template) if at.get(i) == w) / weight >= licenses.ENOUGH:
                    found.add((label, phrase))
        assert found == {(x, True) for x in base} | {(x, False) for x in more} and (best > 0) == bool(found)
        labels += len(found)
    assert labels > 200


def test_texts_of_unknown_language_stay(spark):
    docs = documents(spark, ["Some words", "日本語", "123 !?", "", None], lang=None)
    kept = corpus_pipeline.identified_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_languages_are_told_apart_on_held_out_rows(spark):
    words = {"en": ["the", "thing", "and", "other"], "de": ["der", "schön", "und", "einheit"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[lang], 12)), lang, None) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(900, "123 !?", "en", None), (901, None, None, None), (902, "x" * 5000, None, None)]
    got = {r.doc_id: r for r in languages.predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[:120])
    assert sum(r.held_out for r in got.values()) > 10
    assert [got[900].lang_pred, got[901].lang_pred] == ["und", "und"]


def test_words_are_scored_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "abababab", "abababababab"]
    chances = np.random.default_rng(3).random((len(pieces) + 1, 2)) / 4
    model = languages.PieceModel(text_keys(pieces), 12, chances)

    def likelihood(word: str, k: int) -> float:
        """Tries every first piece; unknown letters have the last chance."""
        if not word:
            return 1.0
        found = [(p, chances[i, k]) for i, p in enumerate(pieces) if word.startswith(p)] or [(word[0], chances[-1, k])]
        return sum(chance * likelihood(word[len(p) :], k) for p, chance in found)

    words = ["a", "abab", "abababababababab", "xabx", "bbaab", "x"]
    scores, known = model.score(pa.array([*words, "ab, ba 12", "12"]))
    want = [[np.log(likelihood(w, k)) for k in (0, 1)] for w in words]
    assert np.allclose(scores[: len(words)], want)
    assert np.allclose(scores[-2], [np.log(likelihood("ab", k) * likelihood("ba", k)) for k in (0, 1)]) and known.tolist() == [True] * 7 + [False]


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    plain, rude = ["tree", "house", "river", "cloud", "stone", "paper"], ["zorgle", "blarfed", "quimpy"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        toxic = int(i % 5 == 0)
        text = " ".join([*rng.choice(plain, 20), *(rng.choice(rude, 2) if toxic else [])])
        rows.append((i, text, "en", None))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (999, None, None, None)], SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(got[i].predicted == int(i % 5 == 0) for i in range(400) if got[i].held_out)
    assert got[999].predicted == 0 and 0 <= got[999].score <= 1
    without = toxicity.toxicity_scores(docs, labels.filter(F.col("toxic") == 0))
    assert without.agg(F.max("predicted")).first()[0] == 0


def test_toxicity_is_learned_from_labels_of_the_given_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARNED", 200)
    rows = [(i, f"tree house river cloud {'zorgle blarfed' if i % 5 == 0 else 'stone paper'}", "en", None) for i in range(200)]  # made-up insults
    labels = spark.range(100_000).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = toxicity.score_texts(docs, toxicity.learn(docs, labels), [docs["doc_id"]]).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in got)


def test_word_beginnings_are_counted_in_little_memory():
    rng = np.random.default_rng(2)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefgh"), (20_000, 9))])
    texts = [" ".join(rng.choice(words, 400)) for _ in range(1000)]  # 4 MB
    batch = pa.RecordBatch.from_arrays([pa.array([*texts, "", None]), pa.array([*[0, 1] * 500, 1, None])], ["text", "toxic"])
    tracemalloc.start()
    found = list(toxicity.count_beginnings([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
    for start in ("abc", "hgfed", words[0][:8]):
        key = text_keys([start])[0]
        has = [f" {start}" in f" {t}" for t in texts]
        got = [(r["toxic"], r["other"]) for b in found for r in b.filter(pa.compute.equal(b["key"], key)).to_pylist()]
        assert np.sum(got, axis=0).tolist() == [sum(has[1::2]), sum(has[::2])]


def test_vocabulary_path_comes_from_the_environment():
    assert tokens.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
