"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

The 64 bits are dealt into partitions, correlated bits together. If thresholds t_i satisfy
sum(t_i + 1) = distance + 1, two fingerprints within the distance differ by at most t_i bits
in some partition i. A dynamic programme chooses the thresholds that cost least by the
candidates expected from the bits' statistics. Fingerprints then meet in the buckets of
their partition values, where their full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import components, contracted, saved, tiled
from featurelake.llm.tokens import row_slices

BITS = 64
#: Candidate comparisons that take as long as shuffling one more row.
CHECKS_PER_ROW = 300
#: Buckets with more rows than this are compared in tiles by several tasks.
BUCKET_ROWS = 8192


def shingle_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is set if it is in over half the shingles' hashes."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()  # of bytes: ASCII letters and white space only
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends.tolist()][: max(1, len(words) - shingle + 1)] if words else []
        stops = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
        hashes += [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, stops, strict=False)]
        counts.append(len(starts))
    size = np.array(counts, "i8")
    out = np.zeros(len(texts), "u8")
    full = np.flatnonzero(size)
    if not len(full):
        return out
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    # eight 8-bit counters in each 64-bit number: blocks of 255 hashes can't overflow
    size = size[full]
    blocks = -(-size // 255)
    first = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    start = np.repeat(np.cumsum(size) - size - first * 255, blocks) + np.arange(blocks.sum()) * 255
    sums = np.add.reduceat(bits.view("<u8"), start, axis=0).view("u1").astype("i8")
    ones = np.add.reduceat(sums, first, axis=0)
    out[full] = np.packbits(ones * 2 > size[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, keys: list[Column], shingle: int) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each whole text as a long. Shingles are word
    sequences, repeats included; a shorter text is one shingle, and one without words, or
    a null one, has fingerprint 0."""
    rows = docs.select(*keys, F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("fingerprint"))
    schema = rows.withColumn("fingerprint", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "fingerprint", 1 << 20):
            found = shingle_fingerprints(batch["fingerprint"].to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view("i8"))], schema.names)

    return rows.mapInArrow(run, schema)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of any two bits set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(np.asarray(batch["fingerprint"]).view("u1").reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype("f4")
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["at", "n"])

    found = nodes.select("fingerprint").mapInArrow(run, "at long, n double").groupBy("at").sum("n").collect()
    both = np.zeros(BITS * BITS)
    for at, n in found:
        both[at] = n
    return nodes.count(), both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, count: int, groups: int) -> list[list[int]]:
    """Bits in groups of almost equal size, each bit with those it is most correlated with."""
    share = both.diagonal() / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / count - np.outer(share, share)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for size in [BITS // groups + (i < BITS % groups) for i in range(groups)]:
        group = [max(free, key=lambda b: related[b, free].sum())]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: related[b, group].sum()))
        free = [b for b in free if b not in group]
        out.append(sorted(group))
    return out


def choose_thresholds(both: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and the number of differing bits to search in each, at the least cost.

    ``distance + 1`` steps are shared out: a group given t + 1 of them is searched within t
    bits, one given none isn't searched.
    """
    share = both.diagonal() / max(count, 1)
    differ = 2 * share * (1 - share)  # of two random fingerprints
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for number in range(1, distance + 2):
        groups = group_bits(both, max(count, 1), number)
        costs = []
        for group in groups:
            near = np.zeros(distance + 1)  # chance of a pair to differ in 0, 1, ... bits of the group
            near[0] = 1
            for b in group:
                near = near * (1 - differ[b]) + np.concatenate(([0], near[:-1])) * differ[b]
            rows = np.cumsum([count * comb(len(group), d) / (1 + (d > 0)) for d in range(distance + 1)])
            costs.append([0, *(rows + np.cumsum(near) * count**2 / 2 / CHECKS_PER_ROW)])
        table = {0: (0.0, [])}
        for cost in costs:
            table = {
                total: min(
                    (table[total - k][0] + cost[k], [*table[total - k][1], k - 1])
                    for k in range(total + 1)
                    if total - k in table
                )
                for total in range(distance + 2)
            }
        cost, thresholds = table[distance + 1]
        if cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return best[1]


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def probes(fingerprint: Column, plan: list[tuple[list[int], int]]) -> Column:
    """Buckets of a fingerprint: its own value in each group, and for the groups searched
    within t bits the values that differ in up to t bits. Of two values, one alone has a 0
    in the lowest bit where they differ; only that one visits the other's bucket."""
    found = []
    for number, (group, threshold) in enumerate(plan):
        mask = sum(1 << b for b in group)
        value = fingerprint.bitwiseAND(_long(mask))
        found.append(F.array(F.xxhash64(F.lit(number), value)))
        flips = [c for d in range(1, threshold + 1) for c in combinations(group, d)]
        if flips:
            masks = [sum(1 << b for b in c) for c in flips]
            pairs = F.array(*[F.struct(_long(m).alias("flip"), _long(m & -m).alias("low")) for m in masks])
            visits = F.filter(pairs, lambda p: fingerprint.bitwiseAND(p["low"]) == 0)
            found.append(F.transform(visits, lambda p: F.xxhash64(F.lit(number), value.bitwiseXOR(p["flip"]))))
    return F.concat(*found)


def compare_buckets(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints within ``distance`` in the same bucket. Rows come in bucket order."""
    keys, prints = np.empty(0, "i8"), np.empty(0, "i8")
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, np.asarray(batch["bucket"])])
            prints = np.concatenate([prints, np.asarray(batch["fingerprint"])])
        if not len(keys):
            continue
        # the last bucket may go on in the next batch
        end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        at, bits = np.arange(end), prints[:end].view("u8")
        for step in range(1, end):
            at = at[: np.searchsorted(at, end - step)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            hit = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            yield prints[hit], prints[hit + step]
        keys, prints = keys[end:], prints[end:]


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints within ``distance`` bits."""
    count, both = bit_statistics(nodes)
    if count < 2:
        return nodes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    plan = choose_thresholds(both, count, distance)
    rows = nodes.select("fingerprint", F.explode(probes(F.col("fingerprint"), plan)).alias("bucket"))
    total = count * sum(comb(len(g), d) for g, t in plan for d in range(t + 1))
    return (
        tiled(rows, "fingerprint", BUCKET_ROWS, total)
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: contracted(compare_buckets(batches, distance)), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are chained by ``distance`` bits or less.

    Returns a row per document: doc_id, fingerprint (16 hex digits), component_id (the
    smallest doc_id of the group; null if none has one), text_hash and ``kept``, which holds for
    the rows of the one document that stands for its group. Repeated rows share their values.
    An empty table gives no rows.
    """
    text_hash = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    prints = saved(fingerprints(docs, [docs["doc_id"], text_hash.alias("text_hash")], shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    nodes = saved(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = components(fingerprint_links(nodes, distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = saved(rooted, "rooted-fingerprints")
    stands = rooted.groupBy("root").agg(F.min("first").alias("stands"))
    classes = rooted.join(stands, "root").select("fingerprint", "stands")
    return prints.join(classes, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("stands.doc_id").alias("component_id"),
        "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("stands.doc_id")) & (F.col("text_hash") == F.col("stands.text_hash"))).alias("kept"),
    )
