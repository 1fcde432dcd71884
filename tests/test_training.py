"""Derived features, leaked matches and a trained model against direct computations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.operators.activity import trailing_activity
from featurelake.operators.leakage import leaked_matches
from featurelake.operators.snapshot import SnapshotStore
from featurelake.plans import retrieval, serving, training

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)


def at(hours):
    return None if hours is None else T0 + timedelta(hours=hours)


def hours(stamp):
    return None if stamp is None else (stamp.replace(tzinfo=timezone.utc) - T0) / timedelta(hours=1)


@pytest.mark.parametrize("ttl", [None, 10, 40])
def test_leaks_equal_a_direct_search(spark, ttl):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 1, 1, 2, None]), rnd.choice([None, *range(100)]), rnd.choice([None, *range(0, 140, 3)])) for _ in range(250)]
    spine = [(i, rnd.choice([1, 1, 2, 3, None]), rnd.choice([None, *range(-5, 140)])) for i in range(200)]
    want = {}
    for i, key, t in spine:
        usable = [(e, -1 if c is None else c) for k, e, c in rows if None not in (key, t, e) and k == key and e <= t and (ttl is None or e >= t - ttl)]
        if usable and not 0 <= max(usable)[1] <= t:
            known = max([r for r in usable if 0 <= r[1] <= t], default=(None, None))
            want[i] = (*max(usable), *known)
    history = spark.createDataFrame([(k, at(e), at(c)) for k, e, c in rows], "k int, event timestamp, created timestamp")
    orders = spark.createDataFrame([(i, k, at(t)) for i, k, t in spine], "id int, k int, event_timestamp timestamp")
    leaks = leaked_matches(orders, history, keys=["k"], event_ts="event", created_ts="created", ttl_seconds=ttl and ttl * 3600).collect()
    got = {r.id: (hours(r.event_ts), -1 if r.created_ts is None else hours(r.created_ts), hours(r.known_event_ts), hours(r.known_created_ts)) for r in leaks}
    assert got == want and len(leaks) == len(want) > 20


def test_trailing_activity_looks_back_on_whole_days(spark):
    events = [(1, at(0), 1), (1, at(5), 0), (1, at(24), None), (2, at(49), 1), (None, at(60), 1), (2, None, 1)]
    df = spark.createDataFrame(events, "k int, ts timestamp, good int")
    got = {(r.k, hours(r.event_ts)): (r.event_count, r.success_rate) for r in trailing_activity(df, "k", "ts", F.col("good") == 1, days=2).collect()}
    # an event at midnight belongs to the day that begins; the last midnight is before the newest event
    assert got == {(1, 24): (2, 0.5), (1, 48): (3, 1 / 3)}
    assert trailing_activity(df.limit(0), "k", "ts", F.col("good") == 1).count() == 0


def test_derived_features_are_served_too(spark, small_tables, tmp_path):
    rows = training.orders_with_driver_activity(spark, small_tables, str(tmp_path / "activity"))
    assert rows.where("orders_7d is not null").count() > 0
    newest = {r.driver_id: r.event_ts for r in spark.read.parquet(str(tmp_path / "activity/history")).groupBy("driver_id").agg(F.max("event_ts").alias("event_ts")).collect()}
    served = SnapshotStore(spark, str(tmp_path / "activity/snapshots")).read("driver_order_history")
    assert {r.driver_id: r.event_ts for r in served.collect()} == newest


def best_weights(x, y, penalty=0.005):
    """Newton's method on the mean log loss with penalised weights; the last number is the intercept."""
    scale = np.abs(x).max(0)
    x, bend = np.hstack([x / scale, np.ones((len(x), 1))]), np.append(2 * penalty / scale**2, 0)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(bend), x.T @ (p - y) / len(x) + bend * w)
    return w / np.append(scale, 1)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_scores_are_those_of_the_best_weights(spark, request, tables):
    path = request.getfixturevalue(tables)
    orders = retrieval.orders_with_driver_stats(spark, path).select("conv_rate", "acc_rate", "avg_daily_trips", "order_is_success").toPandas()
    table = orders.dropna(subset=["order_is_success"]).fillna(-1.0).to_numpy("f8")
    w = best_weights(table[:, :3], table[:, 3])
    want = {r.request_id: 1 / (1 + np.exp(-np.dot(r.vector, w[:3]) - w[3])) for r in serving.driver_feature_vectors(spark, path).collect()}
    got = training.requests_scored_for_success(spark, path).collect()
    assert len(got) == serving.driver_feature_vectors(spark, path).count()
    assert all(r.score == pytest.approx(want[r.request_id], rel=1e-3) for r in got)
