"""Vector operators against brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.llm import embeddings, neighbours
from featurelake.llm.common import saved

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_vectors(seed):
    """Loose vectors, groups of near copies, exact copies and unusable rows."""
    rng = np.random.default_rng(seed)
    loose = rng.normal(size=(300, 24))
    near = np.repeat(loose[:6], 30, axis=0) * rng.uniform(0.5, 2, (180, 1)) + rng.normal(size=(180, 24)) * 0.2
    vectors = np.vstack([loose, near, loose[:20], np.repeat(loose[:1], 60, axis=0)]).astype("f4")
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] + [1.0] * 23]
    return vectors.astype("f8"), rows, [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(10_100, rows[0][1], None)]


@pytest.mark.parametrize("crowded", [1500, 40])
def test_vector_links_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(embeddings, "STRIP_ROWS", crowded)
    vectors, rows, odd = made_vectors(1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    least = np.arange(len(rows))
    while (least != (new := np.where(near, least, len(rows)).min(1))).any():
        least = new
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(len(rows))] == list(zip((near.sum(1) - 1).tolist(), least.tolist(), strict=True))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)


def test_strips_meet_without_copies_of_their_vectors(spark):
    nodes = spark.createDataFrame([(1, i, i, 1, [1.0, float(i)]) for i in range(300)], "group long, node long, id long, copies long, vector array<float>")
    for number in (2, 30):
        strips = saved(embeddings.packed_strips(nodes, spark.createDataFrame([(1, number)], "group long, strips long")), "strips")
        assert sorted(r.node for r in strips.select(F.explode("node").alias("node")).collect()) == list(range(300))
        links = embeddings.vector_links(strips, True, 0.93)
        assert "Exchange hashpartitioning" not in links._jdf.queryExecution().executedPlan().toString()
        assert links.groupBy("a").sum("n").count() == 299  # (1, 0) is near no other


def test_nearest_vectors_reach_the_recall_aimed_at(spark):
    vectors, rows, odd = made_vectors(2)
    table = spark.createDataFrame(rows + odd[:5], SCHEMA)
    got = {}
    for r in neighbours.nearest_vectors(table, table["vec_id"] % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = range(0, len(rows), 20)
    assert sorted(got) == list(queries)
    found = 0
    for q in queries:
        scores = (vectors * vectors[q]).sum(1)
        assert all(abs(scores[i] - s) < 1e-9 for i, s in got[q])
        scores[q] = -np.inf
        assert len(got[q]) == 20
        found += len({i for i, _ in got[q]} & set(np.argsort(-scores, kind="stable")[:20].tolist()))
    assert found >= 0.9 * 20 * len(queries)
    assert neighbours.nearest_vectors(table.limit(0), table["vec_id"] % 20 == 0).count() == 0
