"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hashes. A document belongs to the first point
clockwise of its own hash; where that shard is full, it goes on clockwise to the next point
whose shard has room. The loads allowed differ by one row at most and add up to all rows.

Which documents overflow is settled on counts: documents are ranked along the ring, and a
plan, whose size depends on the number of points alone, gives ranges of ranks to shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points of each shard on the ring.
POINTS = 128
#: The ring is ranked in 2**b cells; rows per cell aimed at, and least and most b.
CELL_ROWS, CELL_BITS = 50_000, (10, 18)


def plan_ranges(arcs: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """``(first rank, shard, first slot)`` of each range, for the ``(shard, rows)`` of every
    point in ring order."""
    total = sum(n for _, n in arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    load, ranges, over, start = [0] * shards, [], [], 0

    def give(shard: int, first: int, rows: int) -> int:
        taken = min(rows, room[shard] - load[shard])
        if taken:
            ranges.append((first, shard, load[shard]))
            load[shard] += taken
        return taken

    for at, (shard, rows) in enumerate(arcs):
        taken = give(shard, start, rows)
        if taken < rows:
            over.append((at, start + taken, rows - taken))
        start += rows
    for at, first, rows in over:
        while rows:
            at = (at + 1) % len(arcs)
            taken = give(arcs[at][0], first, rows)
            first, rows = first + taken, rows - taken
    return sorted(ranges)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """All rows dealt to ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard, slot (from
    0 without gaps in each shard) and grown_shard (null: the law is not by key). A null text
    counts as empty. Rows that repeat an id follow each other on the ring.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    total = docs.count()
    bits = min(max(ceil(log2(max(total, 1) / CELL_ROWS + 1)), CELL_BITS[0]), CELL_BITS[1])
    place = F.xxhash64("doc_id")

    def cell(place: Column) -> Column:
        return F.shiftright(place, 64 - bits) + (1 << (bits - 1))

    points = sorted(
        (p, s)
        for p, s in spark.range(shards * POINTS)
        .select(F.xxhash64(F.lit("point"), "id"), F.floor(F.col("id") / POINTS).cast("int"))
        .collect()
    )
    where = [p for p, _ in points]
    width = 1 << (64 - bits)
    cells = []
    for c in range(1 << bits):
        low = (c << (64 - bits)) - (1 << 63)
        a, b = bisect_left(where, low), bisect_right(where, low + width - 1)
        cells.append((c, a, where[a:b]))
    table = F.broadcast(spark.createDataFrame(cells, "cell long, before int, points array<long>"))
    arc = F.col("before") + F.size(F.filter("points", lambda p: p < F.col("place")))
    counts = (
        docs.select(place.alias("place"))
        .withColumn("cell", cell(F.col("place")))
        .join(table, "cell")
        .groupBy("cell", arc.alias("arc"))
        .count()
        .orderBy("cell", "arc")
        .collect()
    )

    # rows past the last point belong to the first one, as an arc of their own at the end
    arcs, first, start = [[s, 0] for _, s in [*points, points[0]]], {}, 0
    for c, a, n in counts:
        arcs[a][1] += n
        first.setdefault(c, start)
        start += n
    ranges = plan_ranges([(s, n) for s, n in arcs], shards)
    starts, given = [r[0] for r in ranges], []
    ordered = [*sorted(first.items()), (None, start)]
    for (c, a), (_, b) in zip(ordered, ordered[1:], strict=False):
        given.append((c, a, ranges[bisect_right(starts, a) - 1 : bisect_left(starts, b)]))
    ranged = spark.createDataFrame(given, "cell long, first long, ranges array<struct<start: long, shard: int, slot: long>>")

    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place")
    ).withColumn("cell", cell(F.col("place")))
    within = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(ranged), "cell")
    rank = F.col("first") + F.col("rank")
    own = F.element_at(F.filter("ranges", lambda r: r["start"] <= rank), -1)
    return ranked.withColumn("own", own).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "own.shard",
        (F.col("own.slot") + rank - F.col("own.start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
