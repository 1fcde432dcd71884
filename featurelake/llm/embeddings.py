"""Near-duplicate vectors: every two distinct vectors of a label are compared.

The vectors of a label are dealt into strips, packed rows of bounded size that are saved once.
A strip meets itself and every other strip of its label. Strips meet in a cartesian join, which
reads the saved ones again but neither ships nor stores copies of them: the comparisons grow
with the square of a label's vectors, the disk space only with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import components, forest, saved
from featurelake.llm.vectors import matrix, usable

#: Vectors of 64 numbers in a strip; of longer ones, a strip holds fewer.
STRIP_ROWS = 4096
#: Linked rows that a task gathers before it adds them up.
_GATHERED = 1_000_000


@dataclass
class Strip:
    """Distinct vectors of one label and length, and how many rows have each."""

    node: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch, row: int, prefix: str = "") -> Strip:
        node, copies = (np.asarray(batch[prefix + c][row].values) for c in ("node", "copies"))
        vectors = np.frombuffer(batch[prefix + "vectors"][row].as_buffer(), "f8" if batch[prefix + "wide"][row].as_py() else "f4")
        return cls(node, copies, vectors.reshape(len(node), -1).astype("f8"))

    def unit(self) -> np.ndarray:
        return self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)


def linked_pairs(left: Strip, right: Strip, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the ``left`` and ``right`` vectors with at least this cosine. If both are the
    same strip, each pair once."""
    one = left.unit()
    other = one if left is right else right.unit()
    small, other_small = one.astype("f4"), other.astype("f4").T
    slack = (one.shape[1] + 8) * 2.0**-23  # bounds the rounding in single precision
    for start in range(0, len(one), 500):
        near = small[start : start + 500] @ other_small
        if left is right:
            np.fill_diagonal(near[:, start:], -2)
        rows = start + np.flatnonzero(near.max(1) >= cosine - slack)
        if not len(rows):
            continue
        exact = one[rows] @ other.T
        a, b = np.nonzero(exact >= cosine - 1e-11)
        close = np.flatnonzero(exact[a, b] < cosine + 1e-11)
        a = rows[a]
        keep = a < b if left is right else np.ones(len(a), bool)
        x, y = left.vectors[a[close]], right.vectors[b[close]]
        keep[close] &= (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)) >= cosine
        yield a[keep], b[keep]


def strip_links(left: Strip, right: Strip, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked nodes of two strips, one node of each one's linked group, and the number of
    rows linked to it."""
    node, shift = (left.node, 0) if left is right else (np.concatenate([left.node, right.node]), len(left.node))
    links, root = np.zeros(len(node), "i8"), np.arange(len(node))
    for a, b in linked_pairs(left, right, cosine):
        links += np.bincount(a, right.copies[b], len(node)).astype("i8") + np.bincount(b + shift, left.copies[a], len(node)).astype("i8")
        a, b = root[a], root[b + shift]
        apart = a != b  # in a dense group, most are connected already
        moved, to = forest(a[apart], b[apart])
        up = np.arange(len(node))
        up[moved] = to
        root = up[root]
    found = np.flatnonzero(links)
    return node[found], node[root[found]], links[found]


def added_up(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row (a, b, n) for each linked node ``a``."""
    node, root, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    nodes, at = np.unique(node, return_inverse=True)
    roots = nodes.copy()
    moved, to = forest(node, root)
    roots[np.searchsorted(nodes, moved)] = to
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(np.bincount(at, n).astype("i8"))], ["a", "b", "n"])


def packed_strips(nodes: DataFrame, strips: DataFrame) -> DataFrame:
    """A row per strip of ``nodes`` (group, node, id, copies, vector). ``strips`` tells their
    number for each group that has more than one."""
    kinds = dict(nodes.dtypes)
    wide = kinds["vector"] != "array<float>"

    def pack(table: pa.Table) -> pa.Table:
        vectors = matrix(table["vector"]).astype("f8" if wide else "f4").tobytes()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], "i4"), table[c].combine_chunks()) for c in ("node", "id", "copies")]
        own = [table[c].slice(0, 1) for c in ("group", "strip", "strips")]
        return pa.table([*own, *lists, pa.array([vectors], pa.binary()), pa.array([wide])], names=names)

    names = ["group", "strip", "strips", "node", "id", "copies", "vectors", "wide"]
    dealt = nodes.join(strips, "group", "left").withColumn("strips", F.coalesce("strips", F.lit(1).cast("long")))
    dealt = dealt.withColumn("strip", F.pmod(F.xxhash64("node", F.lit(7)), "strips"))
    schema = f"group long, strip long, strips long, node array<long>, id array<{kinds['id']}>, copies array<long>, vectors binary, wide boolean"
    return dealt.groupBy("group", "strip").applyInArrow(pack, schema)


def vector_links(strips: DataFrame, crowded: bool, cosine: float) -> DataFrame:
    """Rows (a, b, n), which add up to the number ``n`` of rows linked to a node ``a``, and of
    which those with b <> a connect the linked nodes. ``crowded``: a group has several strips."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for row in range(len(batch)):
                left = Strip.at(batch, row)
                right = Strip.at(batch, row, "other_") if "other_node" in batch.schema.names else left
                parts.append(strip_links(left, right, cosine))
                held += len(parts[-1][0])
                if held > _GATHERED:
                    yield added_up(parts)
                    parts, held = [], 0
        if held:
            yield added_up(parts)

    schema, columns = "a long, b long, n long", ["node", "copies", "vectors", "wide"]
    within = strips.select(*columns).mapInArrow(compare, schema)
    if not crowded:
        return within
    several = strips.filter("strips > 1").select("group", "strip", *columns)
    others = several.toDF(*[f"other_{c}" for c in several.columns])
    # joined by an equality, all strips of a group would be shipped to one task
    same_group = F.col("group").bitwiseXOR(F.col("other_group")) == 0
    pairs = several.join(others, same_group & (F.col("strip") < F.col("other_strip")))
    return within.union(pairs.select(*columns, *[f"other_{c}" for c in columns]).mapInArrow(compare, schema))


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of equal, non-null label, a row per vector.

    Returns vec_id, n_links (other rows with at least this ``cosine``), component_id (smallest
    vec_id reachable by links) and kept (it is the row's own). Vectors that are null or zero or
    hold a null or non-finite number link with nothing, and no vector with one of another
    length. Equal vectors are compared once, for all their rows.
    """
    linkable = F.col("label").isNotNull() & usable(F.col("embedding"))
    keyed = rows.select("vec_id", "label", "embedding").withColumn("node", F.when(linkable, F.xxhash64("label", "embedding")))
    grouped = keyed.filter("node is not null").withColumn("group", F.xxhash64("label", F.size("embedding")))
    numbers = F.approx_count_distinct("node") * F.greatest(F.lit(64), F.max(F.size("embedding")))
    counted = grouped.groupBy("group").agg(F.ceil(numbers / (64 * STRIP_ROWS)).alias("strips"))
    crowded = saved(counted.filter("strips > 1"), "crowded-groups")
    nodes = grouped.groupBy("node").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("group").alias("group"), F.first("embedding").alias("vector")
    )
    # small row groups, so that the strips of one file can be read by several tasks
    strips = saved(packed_strips(nodes, crowded), "strips", **{"parquet.block.size": 4 << 20, "parquet.block.size.row.check.min": 1})
    links = saved(vector_links(strips, not crowded.isEmpty(), cosine), "vector-links")
    roots = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    listed = strips.select(F.inline(F.arrays_zip("node", "id", "copies")))
    rooted = listed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = rooted.join(counts, "node", "left").join(least, "root")
    classes = classes.select("node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return keyed.select("vec_id", "node").join(classes, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("node").isNull() | F.col("vec_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )
