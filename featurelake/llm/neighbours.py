"""Approximate nearest neighbours by balanced posting lists.

Vectors are listed under the centroid nearest to them, and those near a boundary under
further ones too. Queries find their nearest centroids by a walk over a graph of centroids
held in memory, and read the lists whose distance is within a ratio of the nearest one's.
Crowded lists are split, so that tasks stay even.

The largest inner product is the nearest vector once every vector gets one more number that
brings all to the same length, and the query a zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import among_smallest, saved
from featurelake.llm.vectors import matrix, usable

#: Vectors that the centroids are fitted to, and the number of centroids, at most.
FITTED, LISTS = 16_000, 96
#: A vector is listed under up to COPIES centroids within BOUNDARY times the nearest distance.
COPIES, BOUNDARY = 3, 1.05
#: Lists up to this many times as far as the nearest one are read, and at least so many.
RATIO, LEAST = 1.08, 32
#: Rows of a list, and queries to it, that are compared by one task.
LIST_ROWS = 4000


def fit_centroids(vectors: np.ndarray, lists: int, passes: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids by k-means in which crowded lists push vectors away, for balance."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), lists, replace=False)]
    burden = np.zeros(lists)
    for _ in range(passes):
        gaps = (centroids**2).sum(1) - 2 * vectors @ centroids.T
        chosen = (gaps + burden).argmin(1)
        count = np.bincount(chosen, minlength=lists)
        burden += 0.05 * gaps.std() * (count / count.mean() - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, chosen, vectors)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


@dataclass
class CentroidGraph:
    """Each centroid with its nearest ones, and a few far ones that keep the graph connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 12, seed: int = 5) -> CentroidGraph:
        gaps = (centroids**2).sum(1) - 2 * centroids @ centroids.T
        near = np.argsort(gaps, axis=1)[:, : degree + 1]
        ring = np.random.default_rng(seed).permutation(len(centroids))
        after = np.empty(len(centroids), "i8")
        after[ring] = np.roll(ring, 1)
        return cls(centroids, np.hstack([near, after[:, None]]))

    def nearest(self, vectors: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Squared distances to the nearest centroids, infinity for the others.

        These are the ``least`` nearest and all within ``ratio`` times the nearest distance, as
        far as a walk over the graph finds them. Each step opens, for all vectors at once, the
        nearest centroid not opened yet, until that lies outside.
        """
        row, size = np.arange(len(vectors)), (vectors**2).sum(1)
        found = np.full((len(vectors), len(self.centroids)), np.inf)
        found[:, 0] = ((vectors - self.centroids[0]) ** 2).sum(1)
        closed = np.zeros(found.shape, bool)
        length = (self.centroids**2).sum(1)
        kth = min(least, len(length)) - 1

        def limit(found: np.ndarray) -> np.ndarray:
            return np.maximum(ratio**2 * found.min(1), np.partition(found, kth, axis=1)[:, kth])

        while len(row):
            open_ = np.where(closed[row], np.inf, found[row])
            best = open_.argmin(1)
            gap = open_[np.arange(len(row)), best]
            go = (gap <= limit(found[row])) & (gap < np.inf)
            row, best = row[go], best[go]
            closed[row, best] = True
            for edge in self.edges[best].T:
                gap = size[row] + length[edge] - 2 * np.einsum("ij,ij->i", vectors[row], self.centroids[edge])
                found[row, edge] = np.maximum(gap, 0)
        return np.where(found <= limit(found)[:, None], found, np.inf)


def best_matches(queries: np.ndarray, vectors: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows with the ``most`` largest inner products, ties included, and these."""
    for start in range(0, len(queries), 200):
        part = queries[start : start + 200]
        scores = part @ vectors.T
        least = np.partition(scores, -min(most, len(vectors)), axis=1)[:, -min(most, len(vectors))]
        for query, row, low in zip(part, scores, least, strict=True):
            at = np.flatnonzero(row >= low - 1e-9 * max(1.0, abs(low)))
            yield at, (vectors[at] * query).sum(1)  # summed alike in every list


def nearest_vectors(rows: DataFrame, is_query: Column, most: int = 20, ratio: float = RATIO) -> DataFrame:
    """The ``most`` rows with the largest inner product for each query row, its own aside.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Vectors
    that are null or zero or hold a null or non-finite number take no part, and neither do rows
    without vec_id. Repeated rows of one vec_id count once. All vectors must be of one length.
    """
    spark = rows.sparkSession
    valid = rows.filter(usable(rows["embedding"]) & rows["vec_id"].isNotNull()).select("vec_id", F.col("embedding").alias("vector"), is_query.alias("query"))
    # equal vectors are listed once, with the ids that can be among the nearest: the smallest
    same = Window.partitionBy("key").orderBy("vec_id")
    first = valid.withColumn("key", F.xxhash64("vector")).select("key", "vec_id", "vector").withColumn("n", F.row_number().over(same))
    ids = F.array_sort(F.array_distinct(F.collect_list("vec_id"))).alias("ids")
    distinct = saved(first.filter(F.col("n") <= most + 1).groupBy("key").agg(F.first("vector").alias("vector"), ids), "listed-vectors")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    count, longest = distinct.agg(F.count("*"), F.max(length)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], empty)
    sample = distinct.filter(among_smallest(F.col("key"), FITTED, count)).orderBy("key").limit(FITTED).select("vector").toArrow()

    def lengthened(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))[:, None]])

    fitted = lengthened(matrix(sample["vector"]))
    graph = CentroidGraph.of(fit_centroids(fitted, max(1, min(LISTS, len(fitted) // 40))))

    def lists(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2000):
                batch = whole.slice(start, 2000)
                x = matrix(batch["vector"])
                if query:  # a query's length changes no order, but must suit the centroids
                    x = np.hstack([x * (longest / np.linalg.norm(x, axis=1, keepdims=True)), np.zeros((len(x), 1))])
                if query:
                    found = graph.nearest(x, ratio, LEAST)
                else:
                    found = graph.nearest(lengthened(x), BOUNDARY, COPIES)
                    found[found > BOUNDARY**2 * found.min(1, keepdims=True)] = np.inf
                    most_far = np.sort(found, axis=1)[:, min(COPIES, found.shape[1]) - 1]
                    found[found > most_far[:, None]] = np.inf
                row, list_ = np.nonzero(found < np.inf)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(list_)], [*batch.schema.names, "list"])

    posted = distinct.select("key", "vector", "ids")
    posted = posted.mapInArrow(lambda b: lists(b, False), posted.withColumn("list", F.lit(0).cast("long")).schema)
    asked = valid.filter("query").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumnRenamed("vec_id", "query_id")
    asked = asked.mapInArrow(lambda b: lists(b, True), asked.withColumn("list", F.lit(0).cast("long")).schema)
    posted, asked = saved(posted, "postings"), saved(asked, "list-queries")

    # every part of a list meets every part of its queries
    def parts(df: DataFrame) -> dict[int, int]:
        return {r["list"]: -(-r["count"] // LIST_ROWS) for r in df.groupBy("list").count().collect()}

    own, other = parts(posted), parts(asked)
    sizes = spark.createDataFrame([(k, own.get(k, 1), other.get(k, 1)) for k in own.keys() | other.keys()], "list long, own long, other long")

    def dealt(df: DataFrame, key: str, mine: str, yours: str) -> DataFrame:
        split = df.join(F.broadcast(sizes), "list").withColumn(mine, F.pmod(F.xxhash64(key, F.lit(3)), mine))
        return split.withColumn(yours, F.explode(F.sequence(F.lit(0).cast("long"), F.col(yours) - 1)))

    def search(posted: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(posted) and len(asked):
            ids = posted["ids"].to_pylist()
            names = asked["query_id"].to_pylist()
            for name, (at, scores) in zip(names, best_matches(matrix(asked["vector"]), matrix(posted["vector"]), most + 1), strict=True):
                near = [(-s, i) for a, s in zip(at.tolist(), scores.tolist(), strict=True) for i in ids[a] if i != name]
                out.append((name, [{"less": s, "vec_id": i} for s, i in sorted(near)[:most]]))
        kind = pa.list_(pa.struct([("less", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table({"query_id": pa.array([o[0] for o in out], pa.int64()), "near": pa.array([o[1] for o in out], kind)})

    meet = ["list", "own", "other"]
    found = (
        dealt(posted, "key", "own", "other").groupBy(*meet)
        .cogroup(dealt(asked, "query_id", "other", "own").groupBy(*meet))
        .applyInArrow(search, "query_id long, near array<struct<less: double, vec_id: long>>")
    )
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, most).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", (-F.col("near.less")).alias("score")
    )
