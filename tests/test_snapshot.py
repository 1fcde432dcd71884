"""The snapshot store: what writes touch, and writers that get in each other's way."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featurelake.operators.snapshot import ConcurrentWriteError, SnapshotStore, expired
from featurelake.session import work_dir

T = datetime(2026, 10, 1, 12, 0, tzinfo=timezone.utc)
KEY = ["driver_id"]


@pytest.fixture()
def store(spark):
    return SnapshotStore(spark, work_dir(spark, "test_store"), buckets=8)


def rows(spark, *rows):
    """Rows of a driver, the hour of its event time, and a value."""
    data = [(d, T + timedelta(hours=h), None, v) for d, h, v in rows]
    return spark.createDataFrame(data, "driver_id bigint, event_ts timestamp, created_ts timestamp, v int")


def values(store):
    return {r.driver_id: r.v for r in store.read("v").collect()}


def interrupted(store, writer):
    """Lets another writer commit once, just before this store's next commit."""
    commit = store._commit

    def late(*args):
        store._commit = commit
        writer()
        commit(*args)

    store._commit = late


def test_a_batch_of_one_key_rewrites_one_bucket(spark, store):
    store.write("v", rows(spark, *[(d, 0, d) for d in range(100)]), KEY)
    before = store.current("v").files
    assert len(before) == 8
    assert store.upsert("v", rows(spark, (7, 1, -7)), KEY).count() == 100
    after = store.current("v").files
    assert after.keys() == before.keys() and sum(after[b] != before[b] for b in before) == 1
    assert values(store) == {d: d for d in range(100)} | {7: -7}
    store.upsert("v", rows(spark, (7, 0, 70)), KEY, newer_only=True)
    assert values(store)[7] == -7
    # a narrower key type lands in the same bucket
    store.upsert("v", rows(spark, (7, 0, 70)).withColumn("driver_id", F.col("driver_id").cast("int")), KEY)
    assert values(store)[7] == 70 and store.read("v").count() == 100


def test_removal_touches_only_buckets_with_such_rows(spark, store):
    assert store.read("v") is None and store.remove("v", expired(T, 0)) is None
    store.write("v", rows(spark, *[(d, 0, d) for d in range(50)], (50, -3, 0)), KEY)
    before = store.current("v")
    left = store.remove("v", expired(T + timedelta(hours=1), 7200))
    assert sorted(r.driver_id for r in left.collect()) == list(range(50))
    after = store.current("v")
    assert sum(after.files.get(b) != before.files[b] for b in before.files) == 1
    store.remove("v", expired(T, 7200))
    assert store.current("v") == after  # nothing to remove, nothing written
    assert store.remove("v", expired(T + timedelta(hours=9), 0)).count() == 0
    store.upsert("v", rows(spark, (1, 0, 1)), KEY)
    assert values(store) == {1: 1}


def test_a_stream_batch_that_lands_during_an_eviction_stays(spark, store):
    store.write("v", rows(spark, (1, -5, 1), (2, 0, 2)), KEY)
    other = SnapshotStore(spark, store.root)
    batch = rows(spark, (1, 0, 10), (3, 0, 3), (4, -9, 4))
    interrupted(store, lambda: other.upsert("v", batch, KEY, newer_only=True, stream=("topic", 0)))
    store.remove("v", expired(T, 7200))
    assert values(store) == {1: 10, 2: 2, 3: 3}
    other.upsert("v", rows(spark, (3, 1, 99)), KEY, stream=("topic", 0))  # replayed
    assert values(store)[3] == 3


def test_stream_batches_merge_once_whatever_else_is_written(spark, store):
    store.write("v", rows(spark, (1, 0, 1), (2, 0, 2)), KEY)
    for batch, row in ((0, (3, 0, 3)), (1, (1, 1, 4))):
        store.upsert("v", rows(spark, row), KEY, newer_only=True, stream=("topic", batch))
        store.remove("v", expired(T + timedelta(hours=1), 7200))
    store.upsert("v", rows(spark, (9, 0, 9)), KEY, newer_only=True, stream=("topic", 1))  # replayed
    store.upsert("v", rows(spark, (5, 0, 5)), KEY, newer_only=True, stream=("another topic", 0))
    assert values(store) == {1: 4, 2: 2, 3: 3, 5: 5}


def test_the_slower_of_two_writers_loses_nothing(spark, store):
    store.write("v", rows(spark, (1, 0, 1)), KEY)
    other = SnapshotStore(spark, store.root)
    interrupted(store, lambda: other.upsert("v", rows(spark, (2, 0, 2)), KEY))
    store.upsert("v", rows(spark, (3, 0, 3)), KEY)
    assert values(store) == {1: 1, 2: 2, 3: 3}
    # a whole snapshot names the version it was computed from
    read = store.current("v").number
    interrupted(store, lambda: other.upsert("v", rows(spark, (4, 0, 4)), KEY))
    with pytest.raises(ConcurrentWriteError):
        store.write("v", rows(spark, (5, 0, 5)), KEY, replaces=read)
    with pytest.raises(ConcurrentWriteError):
        store.write("v", rows(spark, (5, 0, 5)), KEY)
    store.write("v", rows(spark, (5, 0, 5)), KEY, replaces=store.current("v").number)
    assert values(store) == {5: 5}
