"""The corpus pipeline, stage by stage and as a whole, and all operators on empty tables."""

import numpy as np
import pytest

import corpus_pipeline
from featurelake.llm import jobs

PROSE = {"en": "the river runs past quiet houses and old stone bridges toward distant hills", "de": "der fluss zieht ruhig vorbei an häusern und alten brücken bis zu fernen hügeln"}
RUDE = ["zorgle", "blarfed", "quimpy"]  # made-up insults
SCHEMA = "doc_id long, text string, lang string, line_dedup string, row string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels: clean ones, and some for each stage to reject."""
    rng = np.random.default_rng(7)
    docs, labels = [], []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        words = [f"{w}{rng.choice(['', '', 's', 'er'])}" for w in rng.choice(PROSE[lang].split(), 40)]
        toxic = i % 6 == 0
        docs.append((i, " ".join([*words, *(RUDE if toxic else [])]), lang, "kept", None))
        labels.append((i, int(toxic)))
    docs += [(900, docs[1][1], "de", "kept", None), (901, "123 456", None, "kept", None), (902, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_reject_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = {i for i in range(300) if i % 6}
    kept = corpus_pipeline.identified_language(spark, docs, corpus)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(300), 900}
    german = corpus_pipeline.identified_language(spark, docs, corpus, wanted=frozenset(["de"]), least=0.9)
    assert {r.doc_id for r in german.collect()} == {*range(1, 300, 2), 900}
    unlabelled = corpus_pipeline.identified_language(spark, docs.drop("lang"), corpus)
    assert {r.doc_id for r in unlabelled.collect()} == {*range(300), 900}
    kept = corpus_pipeline.not_toxic(spark, kept, corpus)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean | {900}
    cut = corpus_pipeline.without_repeated_lines(spark, kept, corpus)
    assert cut.columns == docs.columns and cut.filter("line_dedup = 'kept'").count() == len(clean) + 1
    kept = corpus_pipeline.one_of_near_duplicates(spark, kept, corpus)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean


def test_documents_become_sequences(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in rows} == {i for i in range(300) if i % 6}
    assert all(r.offset + r.length <= 2048 for r in rows) and len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) // 2048 + 1


def test_empty_tables_give_no_rows(spark, corpus, tmp_path):
    folder = str(tmp_path)
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame([], "vec_id long, label long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    operators = [
        jobs.documents_without_repeated_lines, jobs.pack_documents, jobs.nearest_embeddings, jobs.near_duplicate_embeddings, jobs.document_toxicity,
        jobs.license_notices, jobs.near_duplicate_documents, jobs.document_languages, jobs.encode_documents, jobs.sharded_documents, corpus_pipeline.run,
    ]
    for operator in operators:
        assert operator(spark, folder).count() == 0, operator
