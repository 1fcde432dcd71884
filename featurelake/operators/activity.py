"""Trailing counts of events per key, as a feature history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.timestamps import MICROS_PER_DAY, ts_lit
from featurelake.operators.pit import spine_time_range


def trailing_activity(events: DataFrame, key: str, ts: str, success: Column, days: int = 7) -> DataFrame:
    """Per key and UTC midnight: the number of events in the ``days`` days before it
    (``event_count``) and the share of them with ``success`` (``success_rate``).

    Midnights reach up to the newest event of all keys; those without an event in their days are
    left out, and so are events without a key or time. Events are summed per day before each day
    is handed to the midnights that look back on it, so a busy key sends few rows.
    """
    usable = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    _, newest = spine_time_range(usable, ts)
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    daily = usable.groupBy(key, day.alias("day")).agg(F.count("*").alias("n"), F.count_if(success).alias("good"))
    seen_from = F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)).alias("day")
    totals = daily.select(key, "n", "good", seen_from).groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    history = totals.select(key, F.timestamp_micros(F.col("day") * F.lit(MICROS_PER_DAY)).alias("event_ts"),
                            F.col("n").alias("event_count"), (F.col("good") / F.col("n")).alias("success_rate"))
    return history.where(F.col("event_ts") <= ts_lit(newest)) if newest else history
