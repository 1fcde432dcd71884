"""What logged loads cover: rows that every load missed, and what loads left in a snapshot.

A load covers the event times ``[start_ts, end_ts)`` and sees the rows created by
``recorded_at``. Of overlapping loads, the one recorded last decides what is served.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.timestamps import MICROS_PER_DAY


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def covered_segments(log: DataFrame) -> DataFrame:
    """The covered time in disjoint segments, none longer than a UTC day: ``day``, ``first`` and
    ``until`` (microseconds, half-open), and ``load``, the time when the last load that covers
    the segment was recorded, and that load's end.

    Starts and ends are put in order for each day, so a log of any length is swept in parallel.
    """
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    loads = log.where(start < end).select(start.alias("start"), end.alias("end"), F.struct("recorded_at", "end_ts").alias("load"))
    daily = loads.withColumn("day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("end") - 1)))).select(
        "day", "load", F.greatest("start", F.col("day") * MICROS_PER_DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * MICROS_PER_DAY).alias("end"))
    points = daily.select("day", F.explode(F.array("start", "end")).alias("first")).distinct()
    next_point = F.lead("first").over(Window.partitionBy("day").orderBy("first"))
    segments = points.withColumn("until", next_point).where("until is not null")
    covering = segments.join(daily, "day").where("start <= first and until <= end")
    return covering.groupBy("day", "first", "until").agg(F.max("load").alias("load"))


def with_last_load(rows: DataFrame, event_ts: str, log: DataFrame) -> DataFrame:
    """The rows that some load covers, with a struct ``load`` of the last one to do so."""
    at = F.unix_micros(rows[event_ts])
    segments = covered_segments(log)
    return rows.join(segments, (_day(at) == segments["day"]) & (at >= segments["first"]) & (at < segments["until"])).select(*rows.columns, "load")


def missed_rows(rows: DataFrame, event_ts: str, created_ts: str, log: DataFrame) -> DataFrame:
    """Covered rows that were created after the last load that covers them, or nobody knows when."""
    late = F.col(created_ts).isNull() | (F.col(created_ts) > F.col("load.recorded_at"))
    return with_last_load(rows, event_ts, log).where(late).select(*rows.columns)


def served_rows(rows: DataFrame, keys: Sequence[str], event_ts: str, created_ts: str, log: DataFrame) -> DataFrame:
    """The snapshot that the logged loads have left: per key, the newest row that was there when
    the last load with a row of this key ran, even if an earlier load had a newer one."""
    seen = with_last_load(rows, event_ts, log).where(F.col(created_ts) <= F.col("load.recorded_at"))
    row = F.struct(*[c for c in rows.columns if c not in keys])
    newest = F.max_by(row, F.struct("load", event_ts, created_ts, row)).alias("row")
    return seen.groupBy(*keys).agg(newest).select(*keys, "row.*").select(*rows.columns)
