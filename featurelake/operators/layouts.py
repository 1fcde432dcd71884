"""Serving layouts: a snapshot written out for external key-value and document stores.

* ``export_long``: one row per key and feature with entity-key bytes and ``Value`` bytes;
* ``import_serving_dump``: the reverse, back to typed feature columns;
* ``export_entity_hash``: one hash record per project and key, merging every view on that
  key, with Murmur3-hashed field names and per-view timestamps;
* ``export_documents``: one document per key and view with a Murmur3-128 id, delivered to a
  user writer in mini-batches from the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.encoding import (
    decode_value, encode_value, entity_key_bytes, le_bytes_to_int, timestamp_message, timestamp_message_bytes,
)
from featurelake.functions.hashing import murmur3_32, murmur3_x64_128_rows
from featurelake.model import DefinitionError

# Expiry timestamp written beside every view's timestamp in hash records: the last second
# of year 9999, i.e. never.
NEVER_EXPIRES_SECONDS = 253402300799


def _key_entries(keys: Sequence[tuple[str, str]]) -> list[tuple[str, Column, str]]:
    return [(name, F.col(name), vt) for name, vt in keys]


def export_long(snapshot: DataFrame, keys: Sequence[tuple[str, str]], features: Sequence[tuple[str, str]],
                event_ts: str = "event_ts", created_ts: str = "created_ts", int64_width: int = 8) -> DataFrame:
    """``(entity_key, feature_name, value, event_ts, created_ts)``, one row per key and feature.

    ``keys`` and ``features`` are ``(column, value_type)`` pairs.
    """
    encoded = snapshot.select(
        entity_key_bytes(_key_entries(keys), int64_width).alias("entity_key"),
        *[encode_value(F.col(f), vt).alias(f"__v{i}") for i, (f, vt) in enumerate(features)],
        F.col(event_ts).alias("event_ts"),
        (F.col(created_ts) if created_ts else F.lit(None).cast("timestamp")).alias("created_ts"),
    )
    items = F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f"__v{i}").alias("value"))
                      for i, (f, _) in enumerate(features)])
    return encoded.select("entity_key", F.inline(items), "event_ts", "created_ts")


def decode_entity_key(key: Column, keys: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed key columns from entity-key bytes of fixed-width (INT32, INT64) keys."""
    entries = sorted(keys)
    pos = 1 + sum(4 + len(name.encode("utf-8")) for name, _ in entries)
    cols = []
    for name, vt in entries:
        width = {"INT64": 8, "INT32": 4}.get(vt)
        if width is None:
            raise DefinitionError(f"key {name!r} of type {vt} is not fixed-width")
        pos += 8
        cols.append(le_bytes_to_int(F.substring(key, pos, width), width).alias(name))
        pos += width
    return cols


def import_serving_dump(cells: DataFrame, keys: Sequence[tuple[str, str]], features: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed feature columns from ``(entity_key, feature_name, value, event_ts)`` cells.

    One row per entity key, from one grouped aggregate over the known feature names (a
    partial aggregate, so one shuffle).
    """
    names = [f for f, _ in features]
    wide = cells.groupBy("entity_key").agg(
        *[F.max(F.when(F.col("feature_name") == f, F.col("value"))).alias(f) for f in names],
        F.max("event_ts").alias("event_ts"),
    )
    return wide.select(
        *decode_entity_key(F.col("entity_key"), keys),
        "event_ts",
        *[decode_value(F.col(f), vt).alias(f) for f, vt in features],
    )


def _varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n % 128 + 128]) + _varint(n // 128)


def _proto_len_prefixed(tag: int, body: Column) -> Column:
    """``tag`` byte, the length as a varint of one to five bytes, and the body bytes."""
    n = F.length(body)
    size = F.lit(None).cast("binary")
    for digits in range(5, 0, -1):
        parts = [F.floor(n / 128**k) % 128 + (128 if k < digits - 1 else 0) for k in range(digits)]
        digits_as_bytes = F.unhex(F.concat(*[F.lpad(F.hex(p.cast("long")), 2, "0") for p in parts]))
        size = F.when(n < 128**digits, digits_as_bytes).otherwise(size)
    return F.concat(F.lit(bytearray([tag])), size, body)


def hash_record_key(project: str, keys: Sequence[tuple[str, str]]) -> Column:
    """Serialized key message: project (1), entity names (2), entity values as ``Value`` (3)."""
    entries = sorted(keys)
    texts = [(0x0A, project.encode()), *((0x12, name.encode()) for name, _ in entries)]
    parts = [F.lit(bytearray([tag]) + _varint(len(text)) + text) for tag, text in texts]
    for name, vt in entries:
        parts.append(_proto_len_prefixed(0x1A, encode_value(F.col(name), vt)))
    return F.concat(*parts)


def field_hash(view: str, feature: str) -> bytes:
    """Little-endian 4-byte Murmur3 of ``view:feature``, computed once on the driver."""
    return murmur3_32(f"{view}:{feature}").to_bytes(4, "little")


def export_entity_hash(project: str, views: Iterable[tuple[str, DataFrame, Sequence[tuple[str, str]], Sequence[tuple[str, str]]]],
                       event_ts: str = "event_ts") -> DataFrame:
    """One record per project and key: ``(project, entity_key, fields)`` with a binary map.

    ``views`` holds ``(view_name, snapshot, keys, features)``. Views on the same key merge into
    one record: a union of per-view cells grouped by key (at most a few cells per key).
    """
    cells = None
    ex = timestamp_message_bytes(NEVER_EXPIRES_SECONDS)
    for view, snap, keys, features in views:
        entries = [F.struct(F.lit(bytearray(field_hash(view, f))).alias("field"), encode_value(F.col(f), vt).alias("value"))
                   for f, vt in features]
        entries.append(F.struct(F.lit(bytearray(f"_ts:{view}".encode())).alias("field"),
                                timestamp_message(F.unix_seconds(F.col(event_ts))).alias("value")))
        entries.append(F.struct(F.lit(bytearray(f"_ex:{view}".encode())).alias("field"), F.lit(bytearray(ex)).alias("value")))
        part = snap.select(hash_record_key(project, keys).alias("entity_key"), F.inline(F.array(*entries)))
        cells = part if cells is None else cells.unionByName(part)
    if cells is None:
        raise DefinitionError("no views to export")
    return cells.groupBy("entity_key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields")
    ).select(F.lit(project).alias("project"), "entity_key", "fields")


def _document_ids(keys: pa.Array) -> pa.Array:
    """Hex Murmur3-128 of each key, hashed in groups of equal length."""
    keys = keys.cast(pa.binary())
    out = np.empty(len(keys), dtype=object)
    lengths = pc.binary_length(keys).to_numpy(zero_copy_only=False)
    data = keys.to_pylist()
    for length in np.unique(lengths):
        idx = np.nonzero(lengths == length)[0]
        rows = np.frombuffer(b"".join(data[i] for i in idx), dtype=np.uint8).reshape(len(idx), int(length))
        hexed = murmur3_x64_128_rows(rows).tobytes().hex()
        for j, i in enumerate(idx):
            out[i] = hexed[32 * j : 32 * (j + 1)]
    return pa.array(out.tolist(), type=pa.string())


def export_documents(project: str, view: str, snapshot: DataFrame, keys: Sequence[tuple[str, str]],
                     features: Sequence[tuple[str, str]], event_ts: str = "event_ts",
                     created_ts: str | None = "created_ts") -> DataFrame:
    """One document per key: ``(project, view_name, document_id, values, event_ts, created_ts)``.

    ``document_id`` is the hex Murmur3-128 of the entity-key bytes; ``values`` maps feature
    names to ``Value`` bytes.
    """
    key_bytes = entity_key_bytes(_key_entries(keys))
    document_id = F.arrow_udf(_document_ids, "string")
    values = F.map_from_arrays(F.array(*[F.lit(f) for f, _ in features]),
                               F.array(*[encode_value(F.col(f), vt) for f, vt in features]))
    return snapshot.select(
        F.lit(project).alias("project"), F.lit(view).alias("view_name"), document_id(key_bytes).alias("document_id"),
        values.alias("values"), F.col(event_ts).alias("event_ts"),
        (F.col(created_ts) if created_ts else F.lit(None).cast("timestamp")).alias("created_ts"),
    )


def deliver_in_batches(df: DataFrame, make_writer: Callable[[int], Callable[[list], None]], batch_size: int = 50) -> None:
    """Send rows to an external store in mini-batches, from every partition in parallel.

    ``make_writer(partition_id)`` runs on the executor and returns a function that receives
    each batch (a list of ``Row``). Writers should upsert by document id, so a retried task
    rewrites the same documents instead of adding new ones.
    """
    from pyspark import TaskContext

    def run(rows: Iterable) -> None:
        ctx = TaskContext.get()
        send = make_writer(ctx.partitionId() if ctx else 0)
        batch = []
        for r in rows:
            batch.append(r)
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    df.foreachPartition(run)
