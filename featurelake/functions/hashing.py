"""MurmurHash3 as used by serving layouts.

Spark's ``hash()`` is Murmur3 with seed 42, so it cannot produce these values. Field names
are hashed once on the driver with :func:`murmur3_32`; per-row document ids are hashed in
Arrow batches with :func:`murmur3_x64_128_rows`, vectorized over rows of equal length.
"""

from __future__ import annotations

import numpy as np

_M32 = 0xFFFFFFFF


def _rotl32(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M32


def murmur3_32(data: bytes | str, seed: int = 0) -> int:
    """MurmurHash3 x86 32-bit, unsigned."""
    if isinstance(data, str):
        data = data.encode("utf-8")
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & _M32
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & _M32
        k = _rotl32(k, 15)
        k = (k * c2) & _M32
        h ^= k
        h = _rotl32(h, 13)
        h = (h * 5 + 0xE6546B64) & _M32
    tail = data[n - n % 4 :]
    k = 0
    for i in reversed(range(len(tail))):
        k ^= tail[i] << (8 * i)
    if tail:
        k = (k * c1) & _M32
        k = _rotl32(k, 15)
        k = (k * c2) & _M32
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M32
    h ^= h >> 16
    return h


_C1 = np.uint64(0x87C37B91114253D5)
_C2 = np.uint64(0x4CF5AD432745937F)


def _rotl64(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _fmix64(k: np.ndarray) -> np.ndarray:
    k = k ^ (k >> np.uint64(33))
    k = k * np.uint64(0xFF51AFD7ED558CCD)
    k = k ^ (k >> np.uint64(33))
    k = k * np.uint64(0xC4CEB9FE1A85EC53)
    return k ^ (k >> np.uint64(33))


def murmur3_x64_128_rows(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """MurmurHash3 x64 128-bit of each row of a ``(n, length)`` uint8 array.

    Returns an ``(n, 16)`` uint8 array: ``h1`` then ``h2``, each little-endian, which is the
    byte order of the common ``hash_bytes`` form.
    """
    rows = np.ascontiguousarray(rows, dtype=np.uint8)
    n, length = rows.shape
    with np.errstate(over="ignore"):
        h1 = np.full(n, seed, dtype=np.uint64)
        h2 = np.full(n, seed, dtype=np.uint64)
        nblocks = length // 16
        if nblocks:
            blocks = rows[:, : nblocks * 16].copy().view("<u8").reshape(n, nblocks, 2)
            for b in range(nblocks):
                k1 = blocks[:, b, 0].astype(np.uint64)
                k2 = blocks[:, b, 1].astype(np.uint64)
                k1 = _rotl64(k1 * _C1, 31) * _C2
                h1 ^= k1
                h1 = _rotl64(h1, 27) + h2
                h1 = h1 * np.uint64(5) + np.uint64(0x52DCE729)
                k2 = _rotl64(k2 * _C2, 33) * _C1
                h2 ^= k2
                h2 = _rotl64(h2, 31) + h1
                h2 = h2 * np.uint64(5) + np.uint64(0x38495AB5)
        tail = rows[:, nblocks * 16 :].astype(np.uint64)
        t = tail.shape[1]
        if t > 8:
            k2 = np.zeros(n, dtype=np.uint64)
            for i in range(8, t):
                k2 ^= tail[:, i] << np.uint64(8 * (i - 8))
            k2 = _rotl64(k2 * _C2, 33) * _C1
            h2 ^= k2
        if t > 0:
            k1 = np.zeros(n, dtype=np.uint64)
            for i in range(min(t, 8)):
                k1 ^= tail[:, i] << np.uint64(8 * i)
            k1 = _rotl64(k1 * _C1, 31) * _C2
            h1 ^= k1
        h1 ^= np.uint64(length)
        h2 ^= np.uint64(length)
        h1 = h1 + h2
        h2 = h2 + h1
        h1 = _fmix64(h1)
        h2 = _fmix64(h2)
        h1 = h1 + h2
        h2 = h2 + h1
    out = np.empty((n, 2), dtype="<u8")
    out[:, 0] = h1
    out[:, 1] = h2
    return out.view(np.uint8).reshape(n, 16)


def murmur3_x64_128(data: bytes, seed: int = 0) -> bytes:
    """MurmurHash3 x64 128-bit of one byte string."""
    arr = np.frombuffer(data, dtype=np.uint8).reshape(1, len(data))
    return murmur3_x64_128_rows(arr, seed)[0].tobytes()
