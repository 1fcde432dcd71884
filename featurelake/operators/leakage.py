"""Feature values that a training set holds but that nobody could have known at the time.

An as-of match looks at event times only. A row that was written after the spine row's time
leaks the future into the training set. Beside each such match stands the row that serving
would have used: the newest one among those written by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.timestamps import MICROS_PER_SECOND, utc_date
from featurelake.operators.pit import History, join_histories


def known_rows(history: DataFrame, keys: Sequence[str], event_ts: str, created_ts: str) -> DataFrame:
    """What was the newest row of each key, from when on: the keys, ``known_at``,
    ``known_event_ts`` and ``known_created_ts``.

    A row is known from the later of its two times. Rows that arrive when a newer one is known
    already are left out, so an as-of join on ``known_at`` finds the newest known row. Each day of
    a key is one group, which starts from the newest row of the days before.
    """
    keys = list(keys)
    times = F.struct(F.col(event_ts).alias("event"), F.col(created_ts).alias("created"))
    usable = history.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, event_ts, created_ts])))
    rows = usable.select(*keys, times.alias("times"), F.greatest(event_ts, created_ts).alias("known_at"))
    rows = rows.withColumn("day", utc_date(F.col("known_at")))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(F.max("times").alias("newest"))
    days = days.select(*keys, "day", F.max("newest").over(earlier).alias("before"))
    so_far = F.max("times").over(Window.partitionBy(*keys, "day").orderBy("known_at"))  # with rows of the same time
    newest = rows.join(days, [*keys, "day"]).withColumn("newest", F.greatest(so_far, "before"))
    return newest.where(F.col("times") == F.col("newest")).select(
        *keys, "known_at", F.col("times.event").alias("known_event_ts"), F.col("times.created").alias("known_created_ts"))


def leaked_matches(spine: DataFrame, history: DataFrame, *, keys: Sequence[str], event_ts: str, created_ts: str,
                   ttl_seconds: int | None = None, spine_ts: str = "event_timestamp") -> DataFrame:
    """Spine rows whose as-of match was written after the spine row's time, or at an unknown time.

    Adds the match's ``event_ts`` and ``created_ts``, and ``known_event_ts`` and
    ``known_created_ts`` of the row known at that time, null if there was none within the TTL.
    """
    matches = History(history, event_ts, [event_ts, created_ts], created_ts, ttl_seconds,
                      {event_ts: "event_ts", created_ts: "created_ts"}, "matched")
    known = History(known_rows(history, keys, event_ts, created_ts), "known_at", ["known_event_ts", "known_created_ts"],
                    ttl_seconds=ttl_seconds)
    joined = join_histories(spine, [matches, known], join_keys=keys, spine_ts=spine_ts)
    leaks = joined.where(F.col("matched") & F.coalesce(F.col("created_ts") > F.col(spine_ts), F.lit(True))).drop("matched")
    if ttl_seconds:
        # the newest known row is too old by its event time: so are all others
        oldest = F.unix_micros(spine_ts) - F.lit(int(ttl_seconds) * MICROS_PER_SECOND)
        fresh = F.unix_micros("known_event_ts") >= oldest
        leaks = leaks.withColumns({c: F.when(fresh, F.col(c)) for c in ("known_created_ts", "known_event_ts")})
    return leaks
