"""Streaming jobs over a small made-up topic archive: results, replays and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from featurelake.model import MESSAGE_COLUMNS
from featurelake.streaming.messages import parse_messages

SCHEMA = "msg_offset bigint, topic string, kafka_partition int, msg_key string, payload string, arrived_at timestamp"
T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)


def msg(offset, driver, minute, conv, created_minute=None, arrive_minute=None, part=0):
    created = f', "created_ts": "2026-09-01T00:{created_minute:02d}:00Z"' if created_minute is not None else ""
    payload = f'{{"driver_id": {driver}, "event_ts": "2026-09-01T00:{minute:02d}:00Z"{created}, "conv": {conv}, "acc": 0.5, "trips_avg": 1}}'
    arrived = T0 + timedelta(minutes=arrive_minute if arrive_minute is not None else minute, seconds=30)
    return (offset, "driver-stats", part, str(driver), payload, arrived)


# made-up messages: the second file brings a late, older message for driver 1, a replay of
# an earlier message at a new offset, and a malformed payload
FIRST = [msg(1, 1, 10, 0.1, 10), msg(2, 2, 11, 0.2, 11), msg(3, 1, 12, 0.3, 12)]
SECOND = [msg(4, 1, 5, 0.9, 5, arrive_minute=20), msg(5, 2, 11, 0.2, 11, arrive_minute=21),
          (6, "driver-stats", 0, None, '{"driver_id": 3, "event_ts": ', T0 + timedelta(minutes=22)),
          msg(7, 3, 15, 1.5, 15, arrive_minute=23)]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_parsed_columns_are_the_declared_ones(spark):
    parsed = parse_messages(spark.createDataFrame([], SCHEMA)).select(*MESSAGE_COLUMNS.names)
    assert parsed.schema.simpleString() == MESSAGE_COLUMNS.simpleString()
