"""Packing documents into token sequences with length patterns.

A pattern is a set of one to three lengths that fills a sequence. How often to repeat each
pattern is a non-negative least-squares fit of the patterns to the histogram of lengths;
the fit is rounded down, and what it leaves over is packed best-fit from the longest piece.
All of this works on the histogram, whose size depends on the sequence length alone. The
pieces themselves find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import saved
from featurelake.llm.tokens import FragmentCodec, codec, default_vocabulary, row_slices, spans

#: Lengths are fitted in steps of 1/STEPS of a sequence; a pattern wastes less than a step per piece.
STEPS = 256
#: Bytes of text encoded at a time; the encoder's arrays take many times as much memory.
ENCODED_BYTES = 1 << 20


def token_pieces(batches: Iterator[pa.RecordBatch], use: FragmentCodec, size: int, separator: int) -> Iterator[pa.RecordBatch]:
    """The pieces of ``doc_id`` and ``text``, a few texts at a time."""
    for batch in row_slices(batches, "text", ENCODED_BYTES):
        ids, offsets = use.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        pieces = -(-np.diff(offsets) // size)
        doc = np.repeat(np.arange(len(batch)), pieces)
        piece = spans(np.zeros(len(batch), "i8"), pieces)
        start = piece * size
        length = np.minimum(np.diff(offsets)[doc] - start, size)
        raw, at = memoryview(ids).cast("B"), (offsets[doc] + start) * 4
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype("i4")), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def cut_documents(docs: DataFrame, size: int, separator: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Token pieces of every document: its ids and a separator, cut only where longer than ``size``.

    Returns doc_id, piece, start, length, ids_crc32. A null or empty text gives a piece that
    holds the separator alone. Repeated rows give repeated pieces.
    """
    path = vocabulary or default_vocabulary()
    rows = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return token_pieces(batches, codec(path), size, separator)

    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    limit = tolerance * max(1.0, np.abs(target).max(initial=0))
    for _ in range(3 * a.shape[1]):
        gradient = target - gram[:, active] @ x[active]
        gradient[active] = -np.inf
        if gradient.max() <= limit:
            break
        active[gradient.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            best = np.linalg.solve(gram[np.ix_(at, at)] + 1e-9 * np.eye(len(at)), target[at])
            if (best > 0).all():
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            share = (x[at][low] / np.maximum(x[at][low] - best[low], 1e-300)).min()
            x[at] += share * (best - x[at])
            active[at[low & (x[at] <= 1e-9)]] = False
            x[~active] = 0
    return x


def length_patterns(size: int) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill ``size``, longest first."""
    found = [(size, 0, 0)] + [(size - b, b, 0) for b in range(1, size // 2 + 1)]
    found += [(size - b - c, b, c) for c in range(1, size // 3 + 1) for b in range(c, (size - c) // 2 + 1)]
    return np.array(found)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Lengths in a sequence and how many such sequences, for ``counts[length]`` pieces."""
    size = len(counts) - 1
    left = counts.astype("i8").copy()
    plan = [([size], int(left[size]))] if left[size] else []
    left[size] = 0
    step = -(-size // STEPS)
    units = size // step
    steps = np.minimum(-(-np.arange(size + 1) // step), units)
    patterns = length_patterns(units)[1:]
    histogram = np.bincount(steps, left, units + 1)
    usable = ((patterns == 0) | (histogram[patterns] > 0)).all(1)
    patterns = patterns[usable]
    if len(patterns):
        matrix = np.zeros((units + 1, len(patterns)))
        np.add.at(matrix, (patterns.T, np.arange(len(patterns))), 1)
        matrix[0] = 0
        repeats = non_negative_least_squares(matrix, np.where(np.arange(units + 1) > 0, histogram, 0))
        # each part of a pattern's repeats takes the same exact lengths: the longest left in
        # each step, and last whatever fills the sequence best
        lowest = np.searchsorted(steps, np.arange(units + 1))
        for at in np.argsort(-repeats, kind="stable"):
            pattern = patterns[at][patterns[at] > 0]
            while (want := int(repeats[at])) > 0:
                room, lengths = size, []
                for i, s in enumerate(pattern):
                    top = room if i == len(pattern) - 1 else min(room, int(np.searchsorted(steps, s, "right")) - 1)
                    free = left[lowest[s] : top + 1].copy()
                    for n in lengths:
                        if lowest[s] <= n <= top:
                            free[n - lowest[s]] -= 1
                    if not free.any():
                        break
                    lengths.append(int(lowest[s] + np.flatnonzero(free)[-1]))
                    room -= lengths[-1]
                if len(lengths) < len(pattern):
                    break
                many = min([want, *(int(left[n]) // lengths.count(n) for n in lengths)])
                for n in lengths:
                    left[n] -= many
                repeats[at] -= many
                plan.append((lengths, many))
    return plan + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Fill sequences from the longest piece down, each time with the longest piece that fits.

    Equal sequences are made together, so the work depends on the lengths, not on the pieces.
    """
    plan, size = [], len(left) - 1
    left = left.copy()
    present = np.flatnonzero(left)
    while len(present):
        lengths, room = [], size
        use: dict[int, int] = {}
        fits = present
        while len(fits := fits[fits <= room]):
            n = int(fits[-1])
            k = int(min(left[n] - use.get(n, 0), room // n))
            if not k:
                fits = fits[:-1]
                continue
            k = 1 if not lengths else k
            use[n] = use.get(n, 0) + k
            lengths += [n] * k
            room -= n * k
            if left[n] == use[n]:
                fits = fits[:-1]
        many = min(int(left[n]) // k for n, k in use.items())
        for n, k in use.items():
            left[n] -= many * k
        plan.append((lengths, many))
        present = present[left[present] > 0]
    return plan


def pack(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Give every row with a ``length`` of 1 to ``size`` a ``sequence_id`` and an ``offset``.

    ``order`` names columns that tell rows apart; equal rows take neighbouring places. The
    rows of one length are ranked in as many groups as their share of all rows needs, so a
    length that most rows share is no bottleneck, and there are at most ``size`` groups more
    than shuffle partitions. ``pieces`` should be a saved table, as it is read several times.
    """
    spark = pieces.sparkSession
    lengths = pieces.groupBy("length").count().collect()
    if not lengths:
        return pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long"))
    share = max(1, sum(r["count"] for r in lengths) // max(8, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    groups = spark.createDataFrame([(r["length"], -(-r["count"] // share)) for r in lengths], "length long, groups long")
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64(*order), "groups"))
    counted = grouped.groupBy("length", "group").count().toPandas().sort_values(["length", "group"])
    counted["before"] = counted.groupby("length")["count"].cumsum() - counted["count"]
    counts = np.zeros(size + 1, "i8")
    np.add.at(counts, counted["length"].to_numpy(), counted["count"].to_numpy())

    plan, places, sequence = plan_sequences(counts), [], 0
    taken = np.zeros(size + 1, "i8")
    for lengths, many in plan:
        offset = 0
        for n in lengths:
            places.append((n, taken[n], sequence, offset))
            taken[n] += many
            offset += n
        sequence += many
    table = pd.DataFrame(places, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])
    # one ascending key for (length, rank): places of a length follow those of shorter ones
    base = np.concatenate(([0], np.cumsum(counts)))
    key = base[table["length"]] + table["rank"].to_numpy()
    sent = spark.sparkContext.broadcast((key, table["sequence"].to_numpy(), table["offset"].to_numpy()))
    first = base[counted["length"]] + counted["before"].to_numpy()
    groups_first = spark.createDataFrame(
        pd.DataFrame({"length": counted["length"], "group": counted["group"], "first": first})
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(at: pd.Series) -> pd.DataFrame:
        key, sequence, offset = sent.value
        found = np.searchsorted(key, at.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[found] + at.to_numpy() - key[found], "offset": offset[found]})

    within = Window.partitionBy("length", "group").orderBy(*order)
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1)
    placed = ranked.join(F.broadcast(groups_first), ["length", "group"]).withColumn("place", place(F.col("first") + F.col("rank")))
    return placed.select(*pieces.columns, "place.*")


def packed_documents(docs: DataFrame, size: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most ``size`` tokens.

    A row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    pieces = saved(cut_documents(docs, size, vocabulary=vocabulary), "pieces")
    return pack(pieces, size, ["doc_id", "piece", "ids_crc32"])
