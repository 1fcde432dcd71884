"""Byte layouts, hashing and topic message parsing."""

from __future__ import annotations

import json
import struct
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from featurelake.functions.encoding import (
    decode_value, encode_value, entity_key_bytes, int_le_bytes, le_bytes_to_int, timestamp_message_bytes,
)
from featurelake.functions.hashing import murmur3_32, murmur3_x64_128
from featurelake.functions.timestamps import floor_to_millis, parse_time_text, utc_date
from featurelake.functions.types import parse_integer_key
from featurelake.operators.layouts import decode_entity_key, export_long, import_serving_dump
from featurelake.streaming.messages import feature_rows, parse_messages


def test_murmur_published_vectors():
    assert murmur3_32("foo") == (-156908512) & 0xFFFFFFFF
    assert murmur3_x64_128(b"foo").hex() == "6145f501578671e2877dba2be487af7e"
    assert murmur3_x64_128(b"The quick brown fox jumps over the lazy dog").hex() == "6c1b07bc7bbc4be347939ac4a93c437a"


def test_entity_key_layout(spark):
    df = spark.createDataFrame([(5000000,), (-1,)], "driver_id bigint")
    got = [bytes(r.k) for r in df.select(entity_key_bytes([("driver_id", F.col("driver_id"), "INT64")]).alias("k")).collect()]
    head = struct.pack("<I", 2) + b"driver_id" + struct.pack("<II", 4, 8)
    assert got == [head + struct.pack("<q", 5000000), head + struct.pack("<q", -1)]
    back = df.select(entity_key_bytes([("driver_id", F.col("driver_id"), "INT64")]).alias("k")).select(
        *decode_entity_key(F.col("k"), [("driver_id", "INT64")]))
    assert [r.driver_id for r in back.collect()] == [5000000, -1]


def test_int_le_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (-2,), (2**31 - 1,), (-(2**31),)], "x int")
    out = df.select(int_le_bytes(F.col("x"), 4).alias("b")).select(le_bytes_to_int(F.col("b"), 4).alias("y"))
    assert [r.y for r in out.collect()] == [0, 1, -2, 2**31 - 1, -(2**31)]


def test_value_messages(spark):
    df = spark.createDataFrame([(0.5, 3), (float("nan"), -1), (None, None), (1e-40, 300)], "f float, i int")
    enc = df.select(encode_value(F.col("f"), "FLOAT").alias("fb"), encode_value(F.col("i"), "INT32").alias("ib"))
    rows = enc.collect()
    assert bytes(rows[0].fb) == b"\x35" + struct.pack("<f", 0.5)
    assert bytes(rows[0].ib) == b"\x18\x03"
    assert bytes(rows[1].fb) == b"" and bytes(rows[1].ib) == b"\x18" + b"\xff" * 9 + b"\x01"
    assert bytes(rows[2].fb) == b"" and bytes(rows[2].ib) == b""
    assert bytes(rows[3].ib) == b"\x18\xac\x02"
    dec = enc.select(decode_value(F.col("fb"), "FLOAT").alias("f"), decode_value(F.col("ib"), "INT32").alias("i")).collect()
    assert [(r.f, r.i) for r in dec][:3] == [(0.5, 3), (None, -1), (None, None)]
    assert dec[3].i == 300 and dec[3].f == pytest.approx(1e-40, rel=1e-3)
    timestamp_pb2 = pytest.importorskip("google.protobuf.timestamp_pb2")
    assert timestamp_message_bytes(253402300799) == timestamp_pb2.Timestamp(seconds=253402300799).SerializeToString()


def test_export_import_round_trip(spark):
    ts = datetime(2026, 11, 1, tzinfo=timezone.utc)
    snap = spark.createDataFrame([(1, ts, None, 0.25, None), (2, ts, ts, float("nan"), 7)],
                                 "driver_id bigint, event_ts timestamp, created_ts timestamp, conv_rate float, trips int")
    cells = export_long(snap, [("driver_id", "INT64")], [("conv_rate", "FLOAT"), ("trips", "INT32")])
    assert cells.count() == 4
    back = {r.driver_id: (r.conv_rate, r.trips) for r in
            import_serving_dump(cells, [("driver_id", "INT64")], [("conv_rate", "FLOAT"), ("trips", "INT32")]).collect()}
    assert back == {1: (0.25, None), 2: (None, 7)}


def test_time_text_styles(spark):
    texts = ["2026-09-01T08:06:44Z", "2026-09-01T09:06:44+01:00", "2026-09-01T01:06:44-07:00",
             "2026-09-01 08:06:44.000", "2026-09-01 08:06:44.5", "not a time", "2026-13-01T00:00:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_time_text(F.col("t")).alias("ts")).collect()]
    base = datetime(2026, 9, 1, 8, 6, 44)
    assert got[:4] == [base] * 4
    assert got[4] == datetime(2026, 9, 1, 8, 6, 44, 500000)
    assert got[5:] == [None, None, None]


def test_utc_date_and_millis(spark):
    df = spark.createDataFrame([(datetime(2026, 9, 1, 23, 59, 59, 999999, tzinfo=timezone.utc),)], "ts timestamp")
    r = df.select(utc_date(F.col("ts")).alias("d"), floor_to_millis(F.col("ts")).alias("m")).first()
    assert str(r.d) == "2026-09-01" and r.m == datetime(2026, 9, 1, 23, 59, 59, 999000)


def test_integer_key_text(spark):
    df = spark.createDataFrame([(" 42",), ("42\t",), ("007",), ("4 2",), ("-4",), ("99999999999999999999",), (None,)], "s string")
    assert [r.k for r in df.select(parse_integer_key(F.col("s")).alias("k")).collect()] == [42, 42, 7, None, None, None, None]


# made-up topic messages covering each rejection cause
MESSAGES = [
    '{"driver_id": 1, "event_ts": "2026-09-01T00:00:00Z", "created_ts": null, "conv": 0.5, "acc": 0.25, "trips_avg": 3}',
    '{"driver_id": 2, "event_ts": "2026-09-01 00:00:00.000", "conv": 1, "acc": null, "note": "xxxxxxxx"}',
    '{"driver_id": "3", "event_ts": "2026-09-01T00:00:00Z"}',
    '{"event_ts": "2026-09-01T00:00:00Z", "conv": 0.1}',
    '{"driver_id": 4, "event_ts": "yesterday"}',
    '{"driver_id": 5, "event_ts": "2026-09-01T00:00:00Z", "conv": "NaN"}',
    '{"driver_id": 6, "event_ts": "2026-09-01T00:00:00Z", "trips_avg": 3000000000}',
    '{"driver_id": 7, "event_ts": "2026-09-01T00:00:00Z", "trips_avg": 2.5}',
    '{"driver_id": 8, "event_ts": "2026-09-01T00:00',
    '\x00\x01\x02',
    '[1, 2]',
    '{"driver_id": 9, "event_ts": "2026-09-01T00:00:00Z", "created_ts": "soon"}',
]


def test_message_validity_and_causes(spark):
    df = spark.createDataFrame([(0, i, m) for i, m in enumerate(MESSAGES)], "kafka_partition int, msg_offset bigint, payload string")
    parsed = {r.msg_offset: r for r in parse_messages(df).collect()}
    assert [o for o, r in sorted(parsed.items()) if r.valid] == [0, 1]
    assert all(parsed[o].cause for o in range(2, len(MESSAGES)))
    assert "not a JSON integer" in parsed[2].cause and "missing" in parsed[3].cause
    assert "INT range" in parsed[6].cause and "not valid JSON" in parsed[8].cause
    rows = {r.driver_id: r for r in feature_rows(parse_messages(df)).collect()}
    assert rows[2].conv_rate == 1.0 and rows[2].acc_rate is None and rows[2].avg_daily_trips is None
    assert rows[1].avg_daily_trips == 3 and rows[1].event_ts == rows[2].event_ts


def varint(n: int) -> bytes:
    return bytes([n & 0x7F | 0x80]) + varint(n >> 7) if n > 0x7F else bytes([n])


BIG = 2**53 + 1  # no double holds it


def _decoded_rows(spark, payloads, decode):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p binary").coalesce(1)
    return [tuple(r) for r in df.select("i", decode(F.col("p")).alias("r")).orderBy("i").select("r.*").collect()]


def test_documents_delivered_in_batches(spark, tmp_path):
    from featurelake.operators.layouts import deliver_in_batches, export_documents

    ts = datetime(2026, 11, 1, tzinfo=timezone.utc)
    snap = spark.createDataFrame([(i, ts, None, float(i)) for i in range(23)],
                                 "driver_id bigint, event_ts timestamp, created_ts timestamp, conv_rate float").repartition(3)
    docs = export_documents("p", "v", snap, [("driver_id", "INT64")], [("conv_rate", "FLOAT")])
    ids = {r.document_id for r in docs.collect()}
    assert len(ids) == 23 and all(len(i) == 32 for i in ids)
    key = struct.pack("<I", 2) + b"driver_id" + struct.pack("<II", 4, 8) + struct.pack("<q", 5)
    assert murmur3_x64_128(key).hex() in ids
    folder = tmp_path / "docs"
    folder.mkdir()

    def make_writer(pid):
        counter = iter(range(10**6))

        def send(batch):
            with open(folder / f"{pid}-{next(counter)}.json", "w") as fh:
                json.dump([r.document_id for r in batch], fh)
        return send

    deliver_in_batches(docs, make_writer, batch_size=5)
    sent = [json.loads(p.read_text()) for p in folder.iterdir()]
    assert all(len(b) <= 5 for b in sent) and sorted(i for b in sent for i in b) == sorted(ids)


def test_range_filter_over_parsed_messages(spark, odd_tables):
    # a load range over the parsed archive keeps exactly the valid rows whose event time lies
    # in it, the same as filtering the collected rows
    from featurelake.operators.latest import time_range_filter

    start, end = datetime(2026, 10, 1, tzinfo=timezone.utc), datetime(2026, 10, 15, tzinfo=timezone.utc)
    archive = spark.read.parquet(f"{odd_tables}/feature_stream.parquet")
    rows = feature_rows(parse_messages(archive))
    got = sorted(tuple(r) for r in time_range_filter(rows, "event_ts", start, end).collect())
    lo, hi = int(start.timestamp() * 1_000_000), int(end.timestamp() * 1_000_000)
    marked = rows.withColumn("__us", F.unix_micros("event_ts")).collect()
    want = sorted(tuple(r)[:-1] for r in marked if r["__us"] is not None and lo <= r["__us"] < hi)
    assert got and got == want
