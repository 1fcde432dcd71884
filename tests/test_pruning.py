"""Ranged reads: the history that can't match is never read, and results don't change."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from featurelake.model import Feature, FeatureView, Registry, Source
from featurelake.operators.snapshot import SnapshotStore
from featurelake.operators.stats import exact_kth_values, weighted_quantile
from featurelake.plans.retrieval import historical_features
from featurelake.plans.serving import LoadLog, materialize
from featurelake.session import work_dir
from featurelake.sources.ingest import ingest_partitioned

T = datetime(2026, 10, 1, 12, tzinfo=timezone.utc)
ROWS = "driver_id bigint, ts timestamp, trips int"


def partitioned_view(spark, ttl):
    """Ten days of one driver's history, stored by date; the first date's files are unreadable."""
    rows = spark.createDataFrame([(1, T + timedelta(days=n), n) for n in range(10)], ROWS)
    path = work_dir(spark, "pruning")
    ingest_partitioned(rows, path, "ts")
    # made up for the test: a broken file under a date that no ranged read needs
    for file in Path(path.removeprefix("file:")).glob("date=2026-10-01/*.parquet"):
        file.write_bytes(b"not a Parquet file")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    source = Source("parquet", "ts", path=path, date_partition_column="date", schema=rows.withColumn("date", rows.ts.cast("date")).schema)
    return FeatureView("trips", ("driver_id",), (Feature("trips", "INT32"),), source, ttl_seconds=ttl)


def test_training_set_reads_only_dates_that_can_match(spark):
    view = partitioned_view(spark, ttl=86400)
    spine = spark.createDataFrame([(1, T + timedelta(days=4)), (1, T + timedelta(days=5, hours=1)), (2, None)],
                                  "driver_id bigint, event_timestamp timestamp")
    got = historical_features(spark, spine, Registry({"trips": view}), ["trips:trips"])
    assert sorted((r.driver_id, r.trips) for r in got.collect() if r.driver_id == 1) == [(1, 4), (1, 5)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan


def test_spine_without_times_gives_null_features(spark):
    view = replace(partitioned_view(spark, ttl=None), ttl_seconds=60)
    view = replace(view, source=replace(view.source, path=view.source.path + "/date=2026-10-05", date_partition_column=None, schema=None))
    spine = spark.createDataFrame([(1, None)], "driver_id bigint, event_timestamp timestamp")
    assert [r.trips for r in historical_features(spark, spine, Registry({"trips": view}), ["trips:trips"]).collect()] == [None]


def test_load_reads_only_dates_in_range(spark):
    view, root = partitioned_view(spark, ttl=None), work_dir(spark, "pruned-load")
    store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/log")
    materialize(spark, Registry({"trips": view}), store, log, T + timedelta(days=2), T + timedelta(days=6), ["trips"])
    assert [r.trips for r in store.read("trips").collect()] == [5]  # the end is exclusive
    assert log.read().count() == 1
    days = view.frame(spark, None, T + timedelta(days=2), T + timedelta(days=3)).selectExpr("cast(ts as date) d").collect()
    assert sorted(r.d for r in days) == [date(2026, 10, 3), date(2026, 10, 4)]


def test_selection_ends_with_infinite_values(spark):
    values = [-math.inf, -1e308, -2.0, 3.0, 1e308, math.inf, math.inf]
    df = spark.createDataFrame([(v, 1.0) for v in values], "v double, w double")
    assert [weighted_quantile(df, "v", "w", k) for k in range(1, 8)] == values
    found = exact_kth_values(df, {"v": [1, 2, 4, 5, 7]}, {"v": (-math.inf, math.inf)})
    assert [found["v", k] for k in (1, 2, 4, 5, 7)] == [values[k - 1] for k in (1, 2, 4, 5, 7)]
