"""Records for external stores and topics against bytes put together by hand."""

from __future__ import annotations

import json
import struct
from datetime import datetime, timezone

import pyarrow.parquet as pq

from featurelake.functions.hashing import murmur3_32
from featurelake.operators.layouts import export_entity_hash
from featurelake.plans import serving
from featurelake.sources.publish import publish, topic_records

AT = datetime(2026, 11, 1, tzinfo=timezone.utc)


def field(tag: int, body: bytes) -> bytes:
    return bytes([tag, len(body)]) + body  # for bodies under 128 bytes


def varint(n: int) -> bytes:
    return bytes([n & 0x7F | 0x80]) + varint(n >> 7) if n > 0x7F else bytes([n])


def test_one_hash_record_holds_all_views_of_a_key(spark):
    stats = spark.createDataFrame([("Zoë", AT, 0.5), ("b", AT, None)], "driver string, event_ts timestamp, rate double")
    trips = spark.createDataFrame([("Zoë", AT, 300)], "driver string, event_ts timestamp, trips int")
    keys = [("driver", "STRING")]
    records = export_entity_hash("rides", [("stats", stats, keys, [("rate", "DOUBLE")]), ("trips", trips, keys, [("trips", "INT32")])]).collect()

    def record_key(name: str) -> bytes:
        return field(0x0A, b"rides") + field(0x12, b"driver") + field(0x1A, field(0x12, name.encode()))

    def hashed(name: str) -> bytes:
        return struct.pack("<I", murmur3_32(name))

    got = {bytes(r.entity_key): {bytes(k): bytes(v) for k, v in r.fields.items()} for r in records}
    time, never = b"\x08" + varint(int(AT.timestamp())), b"\x08" + varint(253402300799)
    assert len(records) == 2 and got == {
        record_key("Zoë"): {hashed("stats:rate"): b"\x29" + struct.pack("<d", 0.5), b"_ts:stats": time, b"_ex:stats": never,
                            hashed("trips:trips"): b"\x18" + varint(300), b"_ts:trips": time, b"_ex:trips": never},
        record_key("b"): {hashed("stats:rate"): b"", b"_ts:stats": time, b"_ex:stats": never},
    }


def test_published_rows_can_be_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(7, 0.5, AT), (8, None, None)], "driver_id long, rate double, event_ts timestamp")
    for _ in range(2):  # a topic keeps what was sent before
        publish(topic_records(rows, "stats", [("driver_id", "INT64")], rows.columns), path=str(tmp_path / "topic"))
    sent = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert len(sent) == 4 and {r.topic for r in sent} == {"stats"}
    values = {bytes(r.key): json.loads(bytes(r.value)) for r in sent}
    prefix = struct.pack("<I", 2) + b"driver_id" + struct.pack("<II", 4, 8)
    assert values == {prefix + struct.pack("<q", 7): {"driver_id": 7, "rate": 0.5, "event_ts": "2026-11-01T00:00:00.000Z"},
                      prefix + struct.pack("<q", 8): {"driver_id": 8}}


def test_documents_are_written_in_small_batches(spark, small_tables, tmp_path):
    documents = serving.driver_documents(spark, small_tables, batch_size=7, root=str(tmp_path / "documents"))
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "documents").glob("*.parquet")]
    drivers = serving.driver_snapshot(spark, small_tables).count()
    assert max(sizes) <= 7 and sum(sizes) == documents.select("document_id").distinct().count() == drivers > 7
