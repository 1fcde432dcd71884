"""Keeping snapshots right: load coverage, repairs, comparisons, view checks and lookups by entity."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featurelake.functions.timestamps import utc
from featurelake.model import DefinitionError, Feature, FeatureService, FeatureView, Registry, Source
from featurelake.operators.coverage import missed_rows, served_rows
from featurelake.operators.inference import source_columns, view_columns
from featurelake.operators.snapshot import SnapshotStore, differences
from featurelake.plans import serving
from featurelake.plans.retrieval import historical_features
from featurelake.session import work_dir

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)


def at(hours):
    return None if hours is None else T0 + timedelta(hours=hours)


def age(row):
    """Orders rows by event time and created time, a null created time lowest."""
    return row[0], row[1] is not None, row[1] or 0


def test_coverage_equals_a_direct_search(spark):
    rnd = random.Random(8)
    loads = [(s := rnd.randint(0, 90), s + rnd.choice([0, 5, 30, 70]), rnd.randint(60, 200)) for _ in range(12)]
    rows = [(rnd.randint(1, 9), rnd.randint(-5, 170) / 2, rnd.choice([None, *range(40, 200, 7)]), i) for i in range(400)]
    rows += [(1, None, 50, -1), (1, loads[0][0], 1, -2)]
    log = spark.createDataFrame([(at(s), at(e), at(r)) for s, e, r in loads], "start_ts timestamp, end_ts timestamp, recorded_at timestamp")
    df = spark.createDataFrame([(k, at(t), at(c), v) for k, t, c, v in rows], "k int, ts timestamp, created timestamp, v int")

    covering = {v: [r for s, e, r in loads if t is not None and s <= t < e] for _, t, _, v in rows}
    missed = {v for _, _, c, v in rows if covering[v] and (c is None or c > max(covering[v]))}
    assert {r.v for r in missed_rows(df, "ts", "created", log).collect()} == missed
    served = {}
    for start, end, recorded in sorted(loads, key=lambda load: (load[2], load[1])):
        seen = [r for r in rows if r[1] is not None and start <= r[1] < end and r[2] is not None and r[2] <= recorded]
        for key in {r[0] for r in seen}:
            served[key] = max((r for r in seen if r[0] == key), key=lambda r: r[1:])
    got = served_rows(df, ["k"], "ts", "created", log).collect()
    assert {r.k: r.v for r in got} == {k: r[3] for k, r in served.items()} and len(got) == len(served)


@pytest.fixture()
def views(spark, tmp_path):
    """Two views with the key ``driver_id``, which one source holds as text."""
    def source(name, key_type):
        path = str(tmp_path / name)
        rows = spark.createDataFrame([(1, at(1), at(1), 0.5), (2, at(2), at(9), 0.25)], "id int, ts timestamp, created timestamp, rate double")
        rows.withColumn("id", F.col("id").cast(key_type)).write.parquet(path)
        return Source("parquet", "ts", "created", path, field_mapping=(("id", "driver_id"),))

    def view(name, key_type):
        return FeatureView(name, ("driver_id",), (Feature("rate", "DOUBLE"),), source(name, key_type), entities=("driver",), definition_hash=name)

    return {"a": view("a", "bigint"), "b": view("b", "bigint"), "text": view("text", "string")}


def test_views_are_checked_against_their_sources(spark, views):
    wrong = replace(views["a"], name="wrong", features=(Feature("rate", "FLOAT"), Feature("gone", "INT64")))
    lost = replace(views["a"], name="lost", source=replace(views["a"].source, path="/no/such/folder"))
    registry = Registry({"a": views["a"], "wrong": wrong, "lost": lost})
    found = view_columns(registry, {n: source_columns(spark, v) for n, v in registry.views.items()})
    assert {(c.view_name, c.column_name): c.status for c in found if c.status != "OK"} == {
        ("wrong", "rate"): "MISMATCH", ("wrong", "gone"): "MISSING"} | {("lost", c): "MISSING" for c in ("driver_id", "ts", "created", "rate")}


def test_views_with_conflicting_keys_are_refused(spark, views):
    store = SnapshotStore(spark, work_dir(spark, "test_upkeep"))
    log = serving.LoadLog(spark, f"{store.root}/log")
    good, bad = Registry({n: views[n] for n in ("a", "b")}), Registry(views)
    serving.materialize(spark, good, store, log, at(0), at(5))
    spine = spark.createDataFrame([(1, at(3))], "driver_id bigint, event_timestamp timestamp")
    assert historical_features(spark, spine, good, ["a:rate"]).first().rate == 0.5
    for refused in (lambda: serving.materialize(spark, bad, store, log, at(0), at(5), ["a"]),
                    lambda: serving.materialize_incremental(spark, bad, store, log, at(6), at(6), ["a"]),
                    lambda: historical_features(spark, spine, bad, ["a:rate"])):
        with pytest.raises(DefinitionError, match="driver_id is STRING in text"):
            refused()
    assert log.read().count() == 2


def test_a_repair_serves_late_rows_and_is_logged(spark, views):
    store = SnapshotStore(spark, work_dir(spark, "test_upkeep"))
    log, registry = serving.LoadLog(spark, f"{store.root}/log"), Registry({"a": views["a"]})
    with pytest.raises(DefinitionError, match="no logged load"):
        serving.repair_view(spark, registry, store, log, "a")
    log.append([("a", "a", at(0), at(5), at(6))])  # driver 2's row was written later, at hour 9
    got = serving.repair_view(spark, registry, store, log, "a", at(10)).collect()
    assert [(r.driver_id, r.served_event_ts) for r in got] == [(2, None)]
    assert store.read("a").count() == 2 and log.read().count() == 2
    assert serving.repair_view(spark, registry, store, log, "a", at(11)).count() == 0


def test_differences_find_one_changed_row(spark):
    schema = "k int, event_ts timestamp, created_ts timestamp, v double"
    rows = [(1, at(0), None, None), (2, at(1), at(1), float("nan")), (3, at(2), at(2), 1.0)]
    left = spark.createDataFrame(rows, schema)
    assert [r.same for r in differences(left, left, ["k"]).collect()] == [True] * 3
    right = spark.createDataFrame([rows[0], (2, at(1), at(1), None), (4, at(2), at(2), 1.0)], schema)
    got = {r.k: (r.same, r.event_ts is None) for r in differences(left, right, ["k"]).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (False, False), 4: (False, True)}


def test_entity_names_and_join_keys_look_up_the_same(spark, views):
    registry = Registry({"a": views["a"]})
    service = FeatureService("rates", (("a", ("rate",)),))
    snapshots = {"a": serving.view_snapshot_rows(spark, views["a"])}
    requests = spark.createDataFrame([(1, 1), (2, 7), (3, None)], "request_id int, driver int")

    def look(requests, entities, service=service):
        return serving.lookup_online_features(spark, requests, registry, snapshots, service, entities=entities, statuses=True)

    named = look(requests, ["driver"])
    assert named.columns == ["request_id", "driver_id", "rate", "rate_status"]
    assert [tuple(r)[2:] for r in named.orderBy("request_id").collect()] == [(0.5, "PRESENT"), (None, "NOT_FOUND"), (None, "NOT_FOUND")]
    by_key = look(requests.withColumnRenamed("driver", "driver_id"), ["driver_id"])
    assert sorted(map(str, by_key.collect())) == sorted(map(str, named.collect()))
    for entities, asked in ((["rider"], service), (["driver"], ["a:nope"]), (["driver"], ["nope:rate"]), ([], service)):
        with pytest.raises(DefinitionError):
            look(requests, entities, asked)


def test_incremental_loads_leave_what_a_full_load_does(spark, small_tables):
    got = serving.incremental_loads_equal_full_load(spark, small_tables)
    counts = {r.view_name: (r["count"], r.same) for r in got.groupBy("view_name").agg(F.count("*").alias("count"), F.bool_and("same").alias("same")).collect()}
    assert len(counts) == 3 and all(n > 0 and same for n, same in counts.values())
