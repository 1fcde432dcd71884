"""Point-in-time join: rules on small built rows, and agreement with a brute-force oracle."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from featurelake.model import DefinitionError
from featurelake.operators import pit
from featurelake.operators.pit import History, join_histories, point_in_time_join

T0 = datetime(2026, 10, 1, 12, 0, tzinfo=timezone.utc)
SPINE = "order_id bigint, driver_id bigint, event_timestamp timestamp"
FEATS = "driver_id bigint, datetime timestamp, created timestamp, conv_rate float, trips int"


def h(n: float) -> datetime:
    return T0 + timedelta(hours=n)


def brute_force(spine_rows, feature_rows, ttl_seconds):
    """Nested-loop as-of oracle: one output per spine row."""
    out = []
    for oid, key, t in spine_rows:
        best = None
        if key is not None and t is not None:
            for fk, ts, cr, conv, trips in feature_rows:
                if fk != key or ts is None or ts > t:
                    continue
                if ttl_seconds and ts < t - timedelta(seconds=ttl_seconds):
                    continue
                rank = (ts, cr is not None, cr or T0)
                if best is None or rank > best[0]:
                    best = (rank, conv, trips)
        out.append((oid, key, t, best[1] if best else None, best[2] if best else None))
    return out


def _plain(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 4)
    return v


def norm(rows):
    return sorted([tuple(_plain(v) for v in r) for r in rows], key=repr)


def run(spark, spine_rows, feature_rows, ttl=None, **kw):
    spine = spark.createDataFrame(spine_rows, SPINE)
    feats = spark.createDataFrame(feature_rows, FEATS)
    res = point_in_time_join(spine, feats, join_keys=["driver_id"], feature_ts="datetime", created_ts="created",
                             feature_columns=["conv_rate", "trips"], ttl_seconds=ttl, **kw)
    return norm(res.collect())


def test_rules_on_small_rows(spark):
    feats = [
        (1, h(-3), h(-3), 0.1, 1),
        (1, h(-1), h(-1), 0.2, 2),
        (1, h(-1), h(0.5), 0.15, 3),   # later correction of the same event time wins, even created after t
        (1, h(0), None, 0.9, 9),       # equal time matches; a null created loses to nothing here
        (2, h(-5), h(-5), 0.5, 5),     # older than the two-hour TTL
        (3, None, h(-1), 0.7, 7),      # null event time never matches
        (None, h(-1), h(-1), 0.8, 8),  # null key never matches
    ]
    spine = [(10, 1, h(0)), (11, 1, h(-0.5)), (11, 1, h(-0.5)), (12, 2, h(0)), (13, 3, h(0)),
             (14, None, h(0)), (15, 1, None), (16, 1, h(-10))]
    got = run(spark, spine, feats, ttl=7200)
    want = norm(brute_force(spine, feats, 7200))
    assert got == want
    by_id = {}
    for r in got:
        by_id.setdefault(r[0], []).append(r)
    assert len(by_id[11]) == 2  # repeated spine rows keep their own rows
    assert by_id[10][0][3] == pytest.approx(0.9)
    assert by_id[11][0][3] == pytest.approx(0.15)
    assert by_id[12][0][3] is None


def test_ttl_bound_is_inclusive(spark):
    feats = [(1, h(-2), h(-2), 0.4, 4)]
    spine = [(1, 1, h(0)), (2, 1, h(0) + timedelta(microseconds=1))]
    got = dict((r[0], r[3]) for r in run(spark, spine, feats, ttl=7200))
    assert got[1] == pytest.approx(0.4)
    assert got[2] is None


def test_null_created_is_lowest(spark):
    feats = [(1, h(-1), None, 0.1, 1), (1, h(-1), h(-1), 0.2, 2)]
    got = run(spark, [(1, 1, h(0))], feats)
    assert got[0][3] == pytest.approx(0.2)


def test_stored_nulls_are_copied_not_filled(spark):
    feats = [(1, h(-2), h(-2), 0.3, 3), (1, h(-1), h(-1), None, None)]
    got = run(spark, [(1, 1, h(0))], feats)
    assert got[0][3] is None and got[0][4] is None


@pytest.mark.parametrize("ttl", [None, 7200, 86400, 30 * 86400])
@pytest.mark.parametrize("bucket, task_rows", [(None, 10**7), (None, 12), (3600, 10**7), (86400 * 2, 10**7), (86400 * 2, 5)])
def test_random_against_brute_force(spark, monkeypatch, ttl, bucket, task_rows):
    monkeypatch.setattr(pit, "TASK_ROWS", task_rows)  # with few, hot keys are cut by density
    rnd = random.Random(7 + (ttl or 0) + (bucket or 0))
    feats = []
    for _ in range(300):
        key = rnd.choice([1, 1, 1, 2, 3, None])
        ts = None if rnd.random() < 0.03 else h(rnd.randint(-200, 200) / 4)
        cr = None if rnd.random() < 0.1 else h(rnd.randint(-200, 200) / 4)
        feats.append((key, ts, cr, float(rnd.randint(0, 9)) / 10, rnd.randint(0, 50)))
    # drop full ties with different values so that the expected answer is unique
    seen, unique = set(), []
    for f in feats:
        if (f[0], f[1], f[2]) not in seen:
            seen.add((f[0], f[1], f[2]))
            unique.append(f)
    spine = [(i, rnd.choice([1, 2, 3, 4, None]), None if rnd.random() < 0.03 else h(rnd.randint(-220, 220) / 4))
             for i in range(200)]
    got = run(spark, spine, unique, ttl=ttl, bucket_seconds=bucket)
    want = norm(brute_force(spine, unique, ttl))
    assert got == want


def test_a_hot_key_is_cut_into_tasks_of_even_size(spark, monkeypatch):
    monkeypatch.setattr(pit, "TASK_ROWS", 200)
    # one key has most rows, three quarters of them within an hour
    feats = spark.range(8000).selectExpr(
        "if(id % 10 = 0, id, 7) as driver_id",
        "timestamp_seconds(1790000000 + if(id % 4 = 0, id * 10, 40000 + id div 3)) as datetime", "cast(null as timestamp) as created", "id")
    spine = feats.selectExpr("id as order_id", "driver_id", "datetime as event_timestamp")
    joined = join_histories(spine, [History(feats, "datetime", ["id"], ttl_seconds=7200)], join_keys=["driver_id"])
    assert joined.where("id is null").count() == 0
    day = 86400 * 10**6
    rows = feats.selectExpr("driver_id as k", "datetime as __ts", f"unix_micros(datetime) div {day} as __b")
    cuts = {(r.k, r["__b"]): r["__cuts"] for r in pit._crowded_buckets([rows], ["k"], day).collect()}
    assert {k for k, _ in cuts} == {7}
    parts = Counter()
    for k, b, slot in rows.select("k", "__b", pit._slot(day)).collect():
        parts[k, b, bisect_right(cuts.get((k, b), []), slot)] += 1
    assert len(parts) > 20 and max(parts.values()) < 400  # a part ends with the slot that fills it


def test_views_with_the_same_keys_share_one_exchange(spark):
    rnd = random.Random(3)
    spine_rows = [(i, rnd.choice([1, 2, 3, None]), h(rnd.randint(-80, 80) / 4)) for i in range(80)]
    spine = spark.createDataFrame(spine_rows, SPINE)
    for ttls in ((7200, 3600), (7200, None)):
        rows = [[(rnd.choice([1, 1, 2]), h(rnd.randint(-90, 90) / 4), h(n), n / 100, n) for n in range(60)] for _ in ttls]
        histories = [
            History(spark.createDataFrame(r, FEATS), "datetime", ["conv_rate", "trips"], "created", ttl, {"conv_rate": f"c{i}", "trips": f"t{i}"})
            for i, (r, ttl) in enumerate(zip(rows, ttls))
        ]
        joined = join_histories(spine, histories, join_keys=["driver_id"])
        for i, (r, ttl) in enumerate(zip(rows, ttls)):
            assert norm(joined.select(*spine.columns, f"c{i}", f"t{i}").collect()) == norm(brute_force(spine_rows, r, ttl))
        if all(ttls):
            assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_future_rows_change_nothing(spark):
    feats = [(1, h(-1), h(-1), 0.1, 1), (2, h(-3), h(-3), 0.2, 2)]
    spine = [(1, 1, h(0)), (2, 2, h(0))]
    before = run(spark, spine, feats)
    after = run(spark, spine, feats + [(1, h(5), h(5), 0.9, 9), (2, h(0.01), h(0.01), 0.9, 9)])
    assert before == after


def test_ttl_plan_has_one_exchange_and_no_python(spark):
    spine = spark.createDataFrame([(1, 1, h(0))], SPINE)
    feats = spark.createDataFrame([(1, h(-1), h(-1), 0.1, 1)], FEATS)
    res = point_in_time_join(spine, feats, join_keys=["driver_id"], feature_ts="datetime", created_ts="created",
                             feature_columns=["conv_rate"], ttl_seconds=7200)
    plan = res._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_missing_spine_key_fails(spark):
    spine = spark.createDataFrame([(1, h(0))], "order_id bigint, event_timestamp timestamp")
    feats = spark.createDataFrame([(1, h(-1), h(-1), 0.1, 1)], FEATS)
    with pytest.raises(DefinitionError):
        point_in_time_join(spine, feats, join_keys=["driver_id"], feature_ts="datetime", feature_columns=["conv_rate"])


def test_hot_key_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    # one key holds every row: its history must still land in many window partitions
    feats = [(1, h(i / 2), h(i / 2), 0.5, i) for i in range(24 * 2 * 20)]
    spine = [(i, 1, h(i / 2 + 0.25)) for i in range(24 * 2 * 20)]
    s = spark.createDataFrame(spine, SPINE)
    f = spark.createDataFrame(feats, FEATS)
    res = point_in_time_join(s, f, join_keys=["driver_id"], feature_ts="datetime", created_ts="created",
                             feature_columns=["trips"], ttl_seconds=7200)
    parts = res.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts >= 4
    assert res.where(F.col("trips").isNull()).count() == 0


def test_no_ttl_seed_crosses_empty_buckets(spark):
    # hourly buckets: key 1 has rows only in the first hours, spine rows come days later with
    # buckets in between that hold neither side; key 2 has a tie at the newest event time
    feats = [(1, h(0.1), h(0.2), 0.1, 1), (1, h(1.5), None, 0.2, 2), (1, h(1.5), h(1.6), 0.3, 3),
             (2, h(3), h(3), 0.4, 4), (2, h(3), h(3.5), 0.5, 5), (3, h(100), h(100), 0.6, 6)]
    spine = [(1, 1, h(50)), (2, 1, h(80.5)), (3, 1, h(1.55)), (4, 2, h(200)), (5, 3, h(99)), (6, None, h(50)),
             (7, 1, None), (8, 1, h(50))]
    got = run(spark, spine, feats, bucket_seconds=3600)
    assert got == norm(brute_force(spine, feats, None))
    by_order = {r[0]: r for r in got}
    assert by_order[1][3:] == (0.3, 3) and by_order[4][3:] == (0.5, 5)
    assert by_order[5][3:] == (None, None) and by_order[6][3:] == (None, None) and by_order[7][3:] == (None, None)


def test_no_ttl_plan_has_three_exchanges_and_no_python(spark):
    spine = spark.createDataFrame([(1, 1, h(0))], SPINE)
    feats = spark.createDataFrame([(1, h(-1), h(-1), 0.1, 1)], FEATS)
    res = point_in_time_join(spine, feats, join_keys=["driver_id"], feature_ts="datetime", created_ts="created",
                             feature_columns=["conv_rate"])
    plan = res._jdf.queryExecution().executedPlan().toString()
    # per-bucket maxima with spine buckets, seeds per key, and the as-of window
    assert plan.count("Exchange") == 3
    assert "Python" not in plan and "ArrowEval" not in plan


def test_long_ttl_uses_seeded_day_buckets(spark):
    # a TTL of 30 days would make copied-boundary buckets 120 days wide; seeded day buckets
    # keep a hot key spread, and a seed older than the TTL still gives nulls
    feats = [(1, h(-24 * 40), h(-24 * 40), 0.1, 1), (1, h(-24 * 10), h(-24 * 10), 0.2, 2), (2, h(-24 * 31), None, 0.3, 3)]
    spine = [(1, 1, h(0)), (2, 1, h(-24 * 20)), (3, 2, h(0)), (4, 1, h(-24 * 45))]
    got = run(spark, spine, feats, ttl=30 * 86400)
    assert got == norm(brute_force(spine, feats, 30 * 86400))
    assert {r[0]: r[3] for r in got} == {1: 0.2, 2: 0.1, 3: None, 4: None}
    s = spark.createDataFrame(spine, SPINE)
    f = spark.createDataFrame(feats, FEATS)
    res = point_in_time_join(s, f, join_keys=["driver_id"], feature_ts="datetime", created_ts="created",
                             feature_columns=["trips"], ttl_seconds=30 * 86400)
    assert res._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
