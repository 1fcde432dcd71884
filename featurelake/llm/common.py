"""Helpers shared by the operators: saved intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.session import work_dir

#: So many links, after reduction, are resolved by a single task.
LINKS_PER_TASK = 200_000
#: Size of a hash filter: 2 to this power bits, which are 16 MB.
FILTER_BITS = 27


def saved(df: DataFrame, name: str, **options: int) -> DataFrame:
    """The rows, written once to the shared folder and read from there. ``options``: of Parquet.

    A lost executor then costs a re-read, not a recomputation of all that came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def among_smallest(hash_: Column, wanted: int, total: Column | int) -> Column:
    """Holds for about twice ``wanted`` of ``total`` different hashes, the smallest ones.

    The ``wanted`` smallest can then be found without sending every task's candidates to one.
    """
    return hash_ / 2.0**64 + 0.5 <= F.lit(2.0 * wanted) / F.greatest(F.lit(total), F.lit(1))


def tiled(rows: DataFrame, identity: str, most: int, total: int) -> DataFrame:
    """Split crowded buckets so that no task compares many more than ``2 * most`` rows.

    The rows of a ``bucket`` with more than ``most`` rows are dealt into blocks, and any two
    blocks, or a block and itself, meet in a bucket of their own. ``block`` and ``mixed`` tell
    which pairs to take there: if mixed, those of different blocks. ``total`` bounds the number
    of rows; at most 2000 buckets are split, so that their list can be broadcast.
    """
    most = max(most, total // 2000)
    crowded = rows.groupBy("bucket").count().filter(F.col("count") > most).select("bucket", F.ceil(F.col("count") / most).alias("blocks"))
    joined = rows.join(saved(crowded, "crowded-buckets"), "bucket", "left")
    block = F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(identity, F.lit(7)), "blocks")).cast("long")
    other = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)).cast("long") - 1)
    kept = [c for c in rows.columns if c != "bucket"]
    meeting = F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    spread = joined.withColumn("block", block).withColumn("other", F.explode(other))
    return spread.select(*kept, meeting.alias("bucket"), "block", (F.col("block") != F.col("other")).alias("mixed"))


class HashFilter:
    """Tells of hashes whether they can be among given ones: surely not, or probably.

    One bit per value of their lowest ``FILTER_BITS`` bits. It is made by a grouped sum, and has
    the same bounded size however many hashes there are; with very many, more others pass.
    """

    def __init__(self, hashes: DataFrame):
        bit = F.pmod(hashes[hashes.columns[0]], F.lit(1 << FILTER_BITS))
        words = hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
        found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(1 << FILTER_BITS - 6, "i8")
        bits[np.asarray(found["word"])] = np.asarray(found["bits"])
        self._sent = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = self._sent.value
        bit = hashes & 64 * len(bits) - 1
        return bits[bit >> 6] >> (bit & 63) & 1 == 1

    def column(self, name: str) -> Column:
        """The same for a long column without nulls."""

        @F.arrow_udf("boolean")
        def passes(hashes: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(np.asarray(hashes)))

        return passes(name)


class LongTable:
    """Values of distinct non-negative longs, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = max(8, int(len(keys)).bit_length() + 3)
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._values = np.full(1 << bits, -1, "i8"), np.full(1 << bits, missing, "i4")
        self._missing = missing
        keys, values, slot = np.asarray(keys, "i8"), np.asarray(values), self._slot(np.asarray(keys, "i8"))
        while len(keys):  # in each pass, one key takes each free slot that keys ask for
            free = np.flatnonzero(self._keys[slot] == -1)
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view("u8") * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view("i8")

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found, values = self._keys[slot], self._values[slot]
        at = np.flatnonzero((found != keys) & (found != -1))
        values[found != keys] = self._missing
        while len(at):
            slot[at] = (slot[at] + 1) & self._last
            found = self._keys[slot[at]]
            hit = found == keys[at]
            values[at[hit]] = self._values[slot[at[hit]]]
            at = at[~hit & (found != -1)]
        return values


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links reduced to one per node, from the node to its component's smallest node."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            break
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root = up
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def contracted(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """All links of a task reduced to a forest over the same nodes: each node and its root."""
    left, right, held = [], [], 0
    for a, b in batches:
        left.append(a)
        right.append(b)
        held += len(a)
        if held > 2_000_000:
            a, b = forest(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    if held or len(left) > 1:
        a, b = forest(np.concatenate(left), np.concatenate(right))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contracted((np.asarray(x["a"]), np.asarray(x["b"])) for x in batches)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the nodes of the links (``a``, ``b``: long, not null).

    Tasks reduce the links they hold to forests. While more than ``LINKS_PER_TASK`` are left,
    every node hands over to the neighbour with the smallest hash, so that long chains also
    shrink by a constant factor in each round. A node may be left out if it is its own root.
    """
    moves = []
    while True:
        links = saved(links.select("a", "b").filter("a <> b").distinct().mapInArrow(_contract, "a long, b long"), "links")
        if links.count() <= LINKS_PER_TASK:
            break
        salt = F.lit(len(moves))

        def order(node: str, salt: Column = salt) -> Column:
            return F.struct(F.xxhash64(node, salt).alias("hash"), F.col(node).alias("id"))

        both = links.union(links.select("b", "a"))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        step = saved(best.select("node", F.least("best", order("node")).getField("id").alias("up")), "moves")
        moves.append(step)
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("up", end)
    last = saved(links.coalesce(1).mapInArrow(_contract, "a long, b long"), "roots").toDF("node", "up")
    roots = (moves or [last])[0].withColumnRenamed("up", "root")
    for step in [*moves[1:], last] if moves else []:
        later = step.select(F.col("node").alias("root"), "up")
        roots = roots.join(later, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return roots
