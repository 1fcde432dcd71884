"""Byte layouts of serving stores: entity keys and Protobuf ``Value`` messages.

Entity keys are assembled with built-in expressions (``hex``/``unhex``/``concat``). Value
messages need the IEEE bits of floats and variable-length varints, which built-in
expressions do not offer, so they are encoded and decoded in vectorized Arrow UDFs: numpy
works on whole batches and no Python runs per row.

Key layout: join key names sorted; for each name little-endian ``uint32(2)`` and its UTF-8
bytes (no length); then for each value its little-endian ``uint32`` type code, ``uint32``
byte length and the bytes (INT64 as 8 little-endian bytes, INT32 as 4, STRING as UTF-8).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelake.model import VALUE_TYPE_CODES, DefinitionError

_KEY_TYPES = ("STRING", "BYTES", "INT32", "INT64")


def _le_uint32(n: int) -> bytes:
    return int(n).to_bytes(4, "little")


def _reverse_hex_pairs(h: Column, n_bytes: int) -> Column:
    return F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(n_bytes))])


def int_le_bytes(c: Column, width: int) -> Column:
    """Two's-complement little-endian bytes of an integer column (width 4 or 8)."""
    h = F.lpad(F.hex(c.cast("bigint")), 16, "0")
    tail = F.substring(h, 17 - 2 * width, 2 * width)
    return F.unhex(_reverse_hex_pairs(tail, width))


def le_bytes_to_int(b: Column, width: int) -> Column:
    """Read ``width`` little-endian two's-complement bytes as a signed integer."""
    h = _reverse_hex_pairs(F.hex(b), width)
    if width == 8:
        return F.conv(h, 16, -10).cast("bigint")
    unsigned = F.conv(h, 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")


def entity_key_bytes(keys: list[tuple[str, Column, str]], int64_width: int = 8) -> Column:
    """Serialize ``(join_key_name, column, value_type)`` entries into entity-key bytes.

    ``int64_width=4`` gives the older 4-byte packing of INT64 keys, which fails the job on a
    value outside the INT32 range.
    """
    entries = sorted(keys, key=lambda k: k[0])
    parts: list[Column] = []
    for name, _, _ in entries:
        parts.append(F.lit(bytearray(_le_uint32(2) + name.encode("utf-8"))))
    for name, c, vt in entries:
        if vt not in _KEY_TYPES:
            raise DefinitionError(f"key {name!r}: type {vt} cannot be serialized")
        if vt == "INT64":
            if int64_width == 4:
                checked = F.when(c.between(-(2**31), 2**31 - 1), c).otherwise(
                    F.raise_error(F.concat(F.lit(f"key {name} out of 4-byte range: "), c.cast("string")))
                )
                body = int_le_bytes(checked, 4)
            else:
                body = int_le_bytes(c, 8)
        elif vt == "INT32":
            body = int_le_bytes(c, 4)
        elif vt == "STRING":
            body = F.encode(c, "UTF-8")
        else:
            body = c
        parts.append(F.lit(bytearray(_le_uint32(VALUE_TYPE_CODES[vt]))))
        parts.append(int_le_bytes(F.length(body), 4))
        parts.append(body)
    return F.concat(*parts)


# --- Protobuf Value messages -------------------------------------------------------------

def _binary_from_parts(lengths: np.ndarray, data: np.ndarray, n: int) -> pa.Array:
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())]
    )


def _varint_rows(values: np.ndarray, tag: int, present: np.ndarray) -> pa.Array:
    """Tag byte plus base-128 varint of each value (negatives as 64-bit two's complement)."""
    n = len(values)
    u = values.astype(np.int64).view(np.uint64)
    groups = np.stack([(u >> np.uint64(7 * k)) & np.uint64(0x7F) for k in range(10)], axis=1).astype(np.uint8)
    nbytes = np.ones(n, dtype=np.int64)
    for k in range(1, 10):
        nbytes += (u >> np.uint64(7 * k)) != 0
    cont = np.arange(10)[None, :] < (nbytes[:, None] - 1)
    groups = groups | (cont.astype(np.uint8) << 7)
    rows = np.concatenate([np.full((n, 1), tag, dtype=np.uint8), groups], axis=1)
    keep = (np.arange(11)[None, :] < (nbytes[:, None] + 1)) & present[:, None]
    lengths = np.where(present, nbytes + 1, 0)
    return _binary_from_parts(lengths, rows[keep], n)


def _fixed_rows(raw: np.ndarray, tag: int, present: np.ndarray) -> pa.Array:
    n, width = raw.shape
    rows = np.concatenate([np.full((n, 1), tag, dtype=np.uint8), raw], axis=1)
    lengths = np.where(present, width + 1, 0)
    return _binary_from_parts(lengths, rows[present], n)


def encode_values(arr: pa.Array, value_type: str) -> pa.Array:
    """Encode an Arrow array as Protobuf ``Value`` messages; null (and NaN) is the empty message."""
    code = VALUE_TYPE_CODES[value_type]
    n = len(arr)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    if value_type in ("FLOAT", "DOUBLE"):
        vals = np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.float64)
        present = valid & ~np.isnan(np.where(valid, vals, 0.0))
        dtype = "<f4" if value_type == "FLOAT" else "<f8"
        raw = np.where(present, vals, 0.0).astype(dtype).view(np.uint8).reshape(n, -1)
        return _fixed_rows(raw, (code << 3) | (5 if value_type == "FLOAT" else 1), present)
    if value_type in ("INT32", "INT64", "UNIX_TIMESTAMP", "BOOL"):
        vals = np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
        return _varint_rows(vals, code << 3, valid)
    if value_type in ("STRING", "BYTES"):
        out = []
        for v in arr.to_pylist():
            if v is None:
                out.append(b"")
                continue
            body = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            length = len(body)
            prefix = bytearray([(code << 3) | 2])
            while True:
                byte = length & 0x7F
                length >>= 7
                prefix.append(byte | (0x80 if length else 0))
                if not length:
                    break
            out.append(bytes(prefix) + body)
        return pa.array(out, type=pa.binary())
    raise DefinitionError(f"value type {value_type} has no serving encoding")


def _gather(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    idx = starts[:, None] + np.arange(width)[None, :]
    return data[np.clip(idx, 0, max(len(data) - 1, 0))] if len(data) else np.zeros((len(starts), width), np.uint8)


def decode_values(arr: pa.Array, value_type: str) -> pa.Array:
    """Decode Protobuf ``Value`` messages of one scalar type; the empty message gives null."""
    arr = arr.cast(pa.binary())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=n + 1, offset=arr.offset * 4)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1].astype(np.int64)
    lengths = (offsets[1:] - offsets[:-1]).astype(np.int64)
    null_in = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    present = (lengths > 0) & ~null_in
    if value_type in ("FLOAT", "DOUBLE"):
        width = 4 if value_type == "FLOAT" else 8
        raw = _gather(data, starts + 1, width).astype(np.uint8)
        vals = np.ascontiguousarray(raw).view("<f4" if width == 4 else "<f8").reshape(n)
        return pa.array(vals, mask=~present, type=pa.float32() if width == 4 else pa.float64())
    if value_type in ("INT32", "INT64", "UNIX_TIMESTAMP", "BOOL"):
        raw = _gather(data, starts + 1, 10).astype(np.uint64)
        more = (raw & np.uint64(0x80)) != 0
        # a group belongs to the varint while every earlier group had its continuation bit
        in_varint = np.concatenate([np.ones((n, 1), bool), np.cumprod(more[:, :-1], axis=1).astype(bool)], axis=1)
        in_varint &= np.arange(10)[None, :] < (lengths[:, None] - 1)
        parts = np.where(in_varint, raw & np.uint64(0x7F), np.uint64(0)) << (np.uint64(7) * np.arange(10, dtype=np.uint64))
        u = np.bitwise_or.reduce(parts, axis=1)
        vals = u.view(np.int64)
        if value_type == "INT32":
            return pa.array(vals.astype(np.int32), mask=~present, type=pa.int32())
        if value_type == "BOOL":
            return pa.array(vals != 0, mask=~present, type=pa.bool_())
        return pa.array(vals, mask=~present, type=pa.int64())
    if value_type in ("STRING", "BYTES"):
        out = []
        for i, v in enumerate(arr.to_pylist()):
            if not present[i]:
                out.append(None)
                continue
            pos, length, shift = 1, 0, 0
            while True:
                byte = v[pos]
                length |= (byte & 0x7F) << shift
                pos += 1
                shift += 7
                if not byte & 0x80:
                    break
            body = v[pos : pos + length]
            out.append(body.decode("utf-8") if value_type == "STRING" else body)
        return pa.array(out, type=pa.string() if value_type == "STRING" else pa.binary())
    raise DefinitionError(f"value type {value_type} has no serving encoding")


_SPARK_TYPES = {
    "FLOAT": "float", "DOUBLE": "double", "INT32": "int", "INT64": "bigint", "UNIX_TIMESTAMP": "bigint",
    "BOOL": "boolean", "STRING": "string", "BYTES": "binary",
}


def encode_value(c: Column, value_type: str) -> Column:
    """Column of Protobuf ``Value`` bytes for a scalar feature column."""

    @F.arrow_udf("binary")
    def _encode(a: pa.Array) -> pa.Array:
        return encode_values(a, value_type)

    return _encode(c)


def decode_value(c: Column, value_type: str) -> Column:
    """Typed column from Protobuf ``Value`` bytes of one scalar type."""

    @F.arrow_udf(_SPARK_TYPES[value_type])
    def _decode(a: pa.Array) -> pa.Array:
        return decode_values(a, value_type)

    return _decode(c)


def timestamp_message(seconds: Column) -> Column:
    """A ``google.protobuf.Timestamp`` holding whole seconds (field 1 as varint)."""

    @F.arrow_udf("binary")
    def _encode(a: pa.Array) -> pa.Array:
        valid = ~np.asarray(a.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        vals = np.asarray(a.fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
        return _varint_rows(vals, 0x08, valid)

    return _encode(seconds.cast("bigint"))


def timestamp_message_bytes(seconds: int) -> bytes:
    """The same message for one constant, built on the driver."""
    out = bytearray([0x08])
    v = seconds & 0xFFFFFFFFFFFFFFFF
    while True:
        byte = v & 0x7F
        v >>= 7
        out.append(byte | (0x80 if v else 0))
        if not v:
            break
    return bytes(out)
