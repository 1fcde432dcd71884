"""Materialization, incremental loads, multi-view lookup and retrieval over built views."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from featurelake.model import DefinitionError, Feature, FeatureView, Registry, Source
from featurelake.operators.snapshot import SnapshotStore
from featurelake.plans.retrieval import historical_features
from featurelake.plans.serving import LoadLog, lookup_online_features, materialize, materialize_incremental
from featurelake.session import work_dir

T = datetime(2026, 10, 1, tzinfo=timezone.utc)


def h(n):
    return T + timedelta(hours=n)


@pytest.fixture()
def setup(spark, tmp_path):
    hist = spark.createDataFrame(
        [(1, h(-4), h(-4), 0.1), (1, h(-3), h(-3), 0.3), (2, h(0), h(0), None), (3, h(-4), h(-4), 4.0),
         (3, h(-1), h(-1), 5.0)],
        "id bigint, ts_1 timestamp, created_ts timestamp, value double")
    path = str(tmp_path / "hist")
    hist.write.parquet(path)
    src = Source(kind="parquet", path=path, event_timestamp_column="ts", created_timestamp_column="created_ts",
                 field_mapping=(("ts_1", "ts"), ("id", "driver_id")))
    view = FeatureView("values", ("driver_id",), (Feature("value", "DOUBLE"),), src, ttl_seconds=5 * 86400,
                       definition_hash="h1")
    archive = FeatureView("archive", ("driver_id",), (Feature("value", "DOUBLE"),), src, ttl_seconds=None,
                          online=False, definition_hash="a1")
    registry = Registry({"values": view, "archive": archive})
    root = work_dir(spark, "test_serving")
    return registry, SnapshotStore(spark, f"{root}/snap"), LoadLog(spark, f"{root}/log")


def test_materialize_then_incremental(spark, setup):
    registry, store, log = setup
    rows = materialize(spark, registry, store, log, h(-5), h(-2))
    assert [r[0] for r in rows] == ["values"]  # the offline view is skipped unless named
    snap = {r.driver_id: r.value for r in store.read("values").collect()}
    assert snap == {1: 0.3, 3: 4.0}
    rows = materialize_incremental(spark, registry, store, log, end=h(1), now=h(1))
    assert [(r[0], r[2]) for r in rows] == [("values", h(-2))]
    snap = {r.driver_id: r.value for r in store.read("values").collect()}
    assert snap == {1: 0.3, 2: None, 3: 5.0}
    again = materialize_incremental(spark, registry, store, log, end=h(1), now=h(1))
    assert [(r[2], r[3]) for r in again] == [(h(1), h(1))]


def test_incremental_start_rules(spark, setup):
    registry, store, log = setup
    rows = materialize_incremental(spark, registry, store, log, end=h(1), now=h(1))
    assert rows[0][2] == h(1) - timedelta(days=5)  # no history: now - ttl
    changed = Registry({"values": FeatureView(**{**registry.view("values").__dict__, "definition_hash": "h2"})})
    rows = materialize_incremental(spark, changed, store, log, end=h(2), now=h(2))
    assert rows[0][2] == h(2) - timedelta(days=5)  # a new definition does not resume the old log
    with pytest.raises(DefinitionError, match="no load history and no TTL"):
        materialize_incremental(spark, registry, store, log, end=h(2), now=h(2), views=["archive"])
    with pytest.raises(DefinitionError, match="after end"):
        materialize(spark, registry, store, log, h(3), h(2))


def test_lookup_and_retrieval_over_views(spark, setup):
    registry, store, log = setup
    materialize(spark, registry, store, log, h(-10), h(10), views=["values", "archive"])
    req = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, None)], "request_id bigint, driver_id bigint")
    out = {r.request_id: r.value for r in lookup_online_features(
        spark, req, registry, {"values": store.read("values")}, ["values:value"]).collect()}
    assert out == {1: 0.3, 2: 0.3, 3: None, 4: None}
    with pytest.raises(DefinitionError):
        lookup_online_features(spark, req, registry, {}, ["nope:value"])
    spine = spark.createDataFrame([(1, h(-3.5)), (3, h(0)), (3, h(200))], "driver_id bigint, event_timestamp timestamp")
    got = sorted(((r.driver_id, r.values__value) for r in historical_features(
        spark, spine, registry, ["values:value"], full_feature_names=True).collect()), key=repr)
    assert got == sorted([(1, 0.1), (3, None), (3, 5.0)], key=repr)
    with pytest.raises(DefinitionError, match="join key"):
        historical_features(spark, spine.drop("driver_id").withColumn("x", spine.event_timestamp), registry,
                            ["values:value"])
