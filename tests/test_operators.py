"""Snapshots, lookups, renames, inference, validation and statistics on small built rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from featurelake.model import DefinitionError, Feature, FeatureView, Registry, Source
from featurelake.operators.inference import infer_view
from featurelake.operators.latest import dedupe_versions, latest_per_key, time_range_filter
from featurelake.operators.lookup import feature_vector, lookup
from featurelake.operators.mapping import apply_field_mapping, resolve_references
from featurelake.operators.ranges import interval_join, restrict_to_entities
from featurelake.operators.snapshot import newer_wins, upsert
from featurelake.operators.stats import (
    exact_kth_values, feature_histogram, feature_profile, feature_top_values, monthly_drift,
)
from featurelake.operators.validation import Constraint, in_range_or_null, validate_dataset, validate_rows

T = datetime(2026, 10, 1, 12, 0, tzinfo=timezone.utc)
SNAP = "driver_id bigint, event_ts timestamp, created_ts timestamp, v int"


def hours(n):
    return T + timedelta(hours=n)


def plain(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_latest_per_key_range_and_ties(spark):
    rows = [(1, hours(0), None, 1), (1, hours(0), hours(1), 2), (1, hours(5), hours(5), 3),  # hour 5 is outside
            (2, None, hours(0), 4), (2, hours(-1), hours(-1), 5), (3, hours(-30), hours(0), 6)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, cr timestamp, v int")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts", "cr", start=hours(-24), end=hours(5)).collect()}
    assert got == {1: 2, 2: 5}


def test_dedupe_keeps_latest_created_per_event_time(spark):
    rows = [(1, hours(0), hours(0), 1), (1, hours(0), hours(2), 2), (1, hours(0), None, 3),
            (1, hours(1), None, 4), (1, None, hours(0), 5)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, cr timestamp, v int")
    got = sorted((plain(r.ts), r.v) for r in dedupe_versions(df, ["k"], "ts", "cr").collect())
    assert got == [(plain(hours(0)), 2), (plain(hours(1)), 4)]


def test_time_range_half_open(spark):
    df = spark.createDataFrame([(hours(0),), (hours(1),), (None,)], "ts timestamp")
    assert time_range_filter(df, "ts", hours(0), hours(1)).count() == 1
    assert time_range_filter(df, "ts", hours(0), hours(1), end_inclusive=True).count() == 2


def test_overwrite_sequence_and_newer_wins(spark):
    # five writes to one key: batch upserts let every write through; newer-wins keeps the newest
    writes = [(hours(0), hours(0)), (hours(-1), hours(0)), (hours(1), hours(0)), (hours(1), hours(-1)),
              (hours(1), hours(1))]
    expect_upsert, expect_newer = [1, 2, 3, 4, 5], [1, 1, 3, 3, 5]
    snap_u = snap_n = spark.createDataFrame([], SNAP)
    for i, (et, ct) in enumerate(writes, start=1):
        batch = spark.createDataFrame([(7, et, ct, i)], SNAP)
        snap_u = spark.createDataFrame(upsert(snap_u, batch, ["driver_id"]).collect(), SNAP)
        snap_n = spark.createDataFrame(newer_wins(snap_n, batch, ["driver_id"]).collect(), SNAP)
        assert [r.v for r in snap_u.collect()] == [expect_upsert[i - 1]]
        assert [r.v for r in snap_n.collect()] == [expect_newer[i - 1]]


def test_lookup_statuses_and_freshness(spark):
    snap = spark.createDataFrame([(1, hours(0), None, 10), (2, hours(-5), None, None), (3, hours(0), None, None)], SNAP)
    req = spark.createDataFrame([(100, 1, hours(1)), (101, 1, hours(1)), (102, 2, hours(0)), (103, None, hours(0)),
                                 (104, 9, hours(0)), (105, 3, hours(-1))],
                                "request_id bigint, driver_id bigint, requested_at timestamp")
    plain_out = {r.request_id: (r.v, r.v_status) for r in
                 lookup(req, snap, join_keys=["driver_id"], features=["v"], statuses=True).collect()}
    assert plain_out == {100: (10, "PRESENT"), 101: (10, "PRESENT"), 102: (None, "PRESENT"),
                         103: (None, "NOT_FOUND"), 104: (None, "NOT_FOUND"), 105: (None, "PRESENT")}
    fresh = {r.request_id: (r.v, r.v_status) for r in
             lookup(req, snap, join_keys=["driver_id"], features=["v"], statuses=True, max_age_seconds=7200,
                    as_of="requested_at").collect()}
    assert fresh == {100: (10, "PRESENT"), 101: (10, "PRESENT"), 102: (None, "OUTSIDE_MAX_AGE"),
                     103: (None, "NOT_FOUND"), 104: (None, "NOT_FOUND"), 105: (None, "NULL_VALUE")}


def test_lookup_casts_text_keys(spark):
    snap = spark.createDataFrame([(700, hours(0), None, 1)], "customer_id bigint, event_ts timestamp, created_ts timestamp, v int")
    # made-up request keys with stray white space, a leading zero, a prefix and a sign
    req = spark.createDataFrame([(1, " 700"), (2, "700\t"), (3, "0700"), (4, "cust-700"), (5, "+700"), (6, None)],
                                "request_id bigint, customer_key string")
    got = {r.request_id: r.v for r in
           lookup(req, snap, join_keys=["customer_id"], request_keys=["customer_key"], features=["v"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: None, 5: None, 6: None}


def test_feature_vector_fill(spark):
    df = spark.createDataFrame([(0.5, float("nan"), None)], "a double, b double, c int")
    assert df.select(feature_vector(["a", "b", "c"], -1.0).alias("v")).first().v == [0.5, -1.0, -1.0]


def test_field_mapping_swaps_in_one_step(spark):
    df = spark.createDataFrame([(1, 2, hours(0))], "a bigint, b bigint, t timestamp")
    out = apply_field_mapping(df, {"a": "b", "b": "a", "t": "ts"})
    r = out.first()
    assert (r.a, r.b, out.columns) == (2, 1, ["b", "a", "ts"])
    with pytest.raises(DefinitionError):
        apply_field_mapping(df, {"t": "ts"}, declared=["t"])


def _registry():
    src = Source(kind="parquet", path="unused", event_timestamp_column="ts")
    views = {
        "a": FeatureView("a", ("k",), (Feature("x", "FLOAT"), Feature("y", "INT32")), src, 3600),
        "b": FeatureView("b", ("k",), (Feature("x", "FLOAT"),), src, 0),
    }
    return Registry(views)


def test_reference_resolution_rules():
    reg = _registry()
    assert [r.output_name for r in resolve_references(reg, ["a:x", "b:x"], True)] == ["a__x", "b__x"]
    with pytest.raises(DefinitionError, match="collision"):
        resolve_references(reg, ["a:x", "b:x"])
    with pytest.raises(DefinitionError):
        resolve_references(reg, ["zzz:x"])
    with pytest.raises(DefinitionError):
        resolve_references(reg, ["a:nope"])
    assert reg.view("b").ttl is None


def test_inference(spark):
    one = spark.createDataFrame([], "id bigint, ts_1 timestamp, f double, s string, __hidden int")
    v = infer_view(one.schema, ["id"])
    assert v.event_timestamp_column == "ts_1" and [f.name for f in v.features] == ["f", "s"]
    two = spark.createDataFrame([], "id bigint, ts_1 timestamp, ts_2 timestamp, f double")
    with pytest.raises(DefinitionError, match="event time"):
        infer_view(two.schema, ["id"])


def test_interval_join_against_nested_loop(spark):
    rnd = random.Random(3)
    feats = [(rnd.choice([1, 1, 1, 2, None]), hours(rnd.randint(-40, 40) / 4), i) for i in range(150)]
    spine = [(i, rnd.choice([1, 2, 3, None]), hours(rnd.randint(-40, 40) / 4)) for i in range(60)]
    spine += spine[:5]  # repeated rows multiply
    s = spark.createDataFrame(spine, "order_id bigint, driver_id bigint, event_timestamp timestamp")
    f = spark.createDataFrame(feats, "driver_id bigint, datetime timestamp, v int")
    got = sorted((r.order_id, r.v) for r in interval_join(
        s, f, join_keys=["driver_id"], spine_ts="event_timestamp", feature_ts="datetime", ttl_seconds=7200,
        spine_columns=["order_id", "driver_id", "event_timestamp"], feature_columns=["v"]).collect())
    want = sorted((o, v) for o, k, t in spine for fk, ft, v in feats
                  if k is not None and fk == k and t - timedelta(seconds=7200) <= ft <= t)
    assert got == want


def test_interval_join_keeps_the_matches_of_a_feature_row_together(spark):
    times = [hours(i / 40) for i in range(30)]
    s = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "order_id bigint, driver_id bigint, event_timestamp timestamp")
    f = spark.createDataFrame([(1, t, i) for i, t in enumerate(times)], "driver_id bigint, datetime timestamp, v int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = [r.v for r in interval_join(
            s, f, join_keys=["driver_id"], spine_ts="event_timestamp", feature_ts="datetime", ttl_seconds=7200,
            spine_columns=["order_id", "driver_id", "event_timestamp"], feature_columns=["v"]).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(got) == 30 * 31 // 2
    assert 1 + sum(a != b for a, b in zip(got, got[1:])) == 30


def test_restrict_to_entities_is_a_semi_join(spark):
    src = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (3, 3)], "driver_id bigint, v int")
    ents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "driver_id bigint")
    assert sorted(r.v for r in restrict_to_entities(src, ents, ["driver_id"]).collect()) == [1, 1, 2]


def test_exact_median_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.normal(size=4001), np.full(500, 0.25), rnd.integers(0, 3, 300)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    n = len(vals)
    ks = [1, n // 3, math.ceil(n / 2), n]
    got = exact_kth_values(df, {"x": ks}, {"x": (float(vals.min()), float(vals.max()))})
    srt = np.sort(vals)
    assert [got[("x", k)] for k in ks] == [srt[k - 1] for k in ks]


def test_exact_kth_values_do_not_depend_on_the_window_estimate(spark):
    rnd = np.random.default_rng(11)
    vals = np.concatenate([rnd.normal(size=3001), np.full(400, -0.5), rnd.integers(0, 4, 200)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    n, srt = len(vals), np.sort(vals)
    ks = [1, n // 4, math.ceil(n / 2), n]
    lo, hi = float(vals.min()), float(vals.max())
    # a window around the median, one far below every rank but the first, one a single value
    for window in ((float(srt[n // 2 - 20]), float(srt[n // 2 + 20])), (lo, float(srt[5])), (-0.5, -0.5)):
        got = exact_kth_values(df, {"x": ks}, {"x": (lo, hi)}, {"x": window})
        assert [got[("x", k)] for k in ks] == [srt[k - 1] for k in ks]


def test_profile_histogram_top_values(spark):
    rows = [(float(i % 7), i % 3) for i in range(70)] + [(float("nan"), None), (None, None)]
    df = spark.createDataFrame(rows, "x float, y int")
    prof = {r.feature: r for r in feature_profile(df, ["x", "y"]).collect()}
    assert (prof["x"].rows, prof["x"].missing, prof["x"].nan, prof["x"].num_values) == (72, 1, 1, 70)
    assert prof["x"].median == 3.0 and prof["x"].zeros == 10
    hist = feature_histogram(df, ["x"], buckets=10).collect()
    assert sum(r["count"] for r in hist if r.bucket is not None) == 70
    assert [r["count"] for r in hist if r.bucket is None] == [1]
    assert len([r for r in hist if r.bucket is not None]) == 10
    top = feature_top_values(df, "y", k=2).collect()
    assert [(r["rank"], r.value, r["count"], r.distinct) for r in top] == [(1, "0", 24, 3), (2, "1", 23, 3)]


def test_monthly_drift(spark):
    rows = [(datetime(2026, 9, 3, tzinfo=timezone.utc), 1)] * 3 + [(datetime(2026, 9, 4, tzinfo=timezone.utc), 2)] + \
           [(datetime(2026, 10, 3, tzinfo=timezone.utc), 2)] * 2
    df = spark.createDataFrame(rows, "ts timestamp, v int")
    r = monthly_drift(df, "v", "ts").collect()
    assert [(x.month_a, x.month_b) for x in r] == [("2026-09", "2026-10")]
    assert r[0].linf == pytest.approx(0.75)


def test_validation(spark):
    df = spark.createDataFrame([(0.5, 1), (float("nan"), 1), (1.5, -1), (None, None)], "rate double, trips int")
    check = in_range_or_null(df.rate, 0.0, 1.0) & in_range_or_null(df.trips, 0.0, None)
    assert [r.valid for r in validate_rows(df, check).collect()] == [True, False, False, True]
    assert validate_rows(df, check, drop_invalid=True).count() == 2
    res = {(r.constraint_name, r.feature): (r.violations, r.passed) for r in validate_dataset(
        df, [Constraint("range", "rate", "range", 0.0, 1.0), Constraint("presence", "trips", "presence"),
             Constraint("min_rows", None, "min_rows", min_rows=10)]).collect()}
    assert res == {("range", "rate"): (2, False), ("presence", "trips"): (1, False), ("min_rows", None): (6, False)}


def test_lift_weights_lengths_and_domain(spark):
    from featurelake.operators.stats import byte_lengths, categorical_lift, weighted_profile

    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 0), ("b", 1), (None, 1)], "x string, y int")
    lift = {(r.x_value, r.y_value): r.lift for r in categorical_lift(df, "x", "y").collect()}
    assert lift[("a", "1")] == pytest.approx((2 / 4) / ((2 / 4) * (3 / 4)))
    assert lift[("b", "0")] == pytest.approx((1 / 4) / ((2 / 4) * (1 / 4)))
    w = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (10.0, 3.0), (float("nan"), 5.0), (4.0, None)], "v double, w double")
    r = weighted_profile(w, ["v"], "w").first()
    assert (r.weight_sum, r.mean, r.median) == (5.0, pytest.approx(33 / 5), 10.0)
    lens = byte_lengths(df, ["x"]).first()
    assert (lens.num_values, lens.min_bytes, lens.max_bytes) == (4, 1, 1)
    rows = spark.createDataFrame([("a", [1, 2]), ("a", [1]), ("b", None), ("b", [1, 2, 3]), (None, [1, 2])],
                                 "x string, a array<int>")
    res = {r.constraint_name: (r.violations, r.passed) for r in validate_dataset(rows, [
        Constraint("domain", "x", "domain", allowed=("a",)),
        Constraint("mass", "x", "domain_mass", allowed=("a",), min_mass=0.5),
        Constraint("shape", "a", "shape", min_length=2, max_length=2)]).collect()}
    assert res == {"domain": (2, False), "mass": (2, True), "shape": (2, False)}
