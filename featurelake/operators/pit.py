"""Point-in-time (as-of) join of a feature history onto a spine.

For each spine row with key ``k`` and time ``t`` the match is the feature row with the same
key, event time ``<= t`` (and ``>= t - ttl`` when a TTL is given, both ends inclusive) and
the greatest ``(event time, created time)``, a null created time lowest, and among full ties
the greatest row, so results do not depend on task order. Features come from
that one row as stored; no per-column filling. Every spine row yields exactly one output
row, repeated spine rows included; a null spine key or time gives null features.

Plan: the spine and the histories of all views with the same keys are unioned, and one window,
partitioned by key and a time bucket and ordered by time, carries each view's newest feature
row forward onto the spine rows. The time bucket splits a hot key's history over many tasks:

* with a TTL of up to a week, a feature row also goes into the next bucket when it lies
  within the TTL of that bucket's start, so each bucket is self-contained (one exchange in
  all);
* without a TTL, with a longer TTL (whose buckets would span weeks) or with buckets chosen
  narrower than the TTL, buckets are a day wide by default and each bucket holding spine
  rows is seeded with the newest feature rows of all earlier buckets, found from per-bucket
  maxima (one partial aggregate over both sides and a window over one row per key and
  bucket). The TTL is then checked on the match: when the seed is too old, so is every
  earlier row;
* in large tables, rows are counted per key and time first, and buckets with more than
  ``TASK_ROWS`` rows are cut into parts of about that many, which are seeded like others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.timestamps import MICROS_PER_SECOND, from_micros
from featurelake.functions.types import cast_key
from featurelake.model import DefinitionError
from featurelake.session import work_dir

DAY_SECONDS = 86_400
# TTLs beyond this would make copied-boundary buckets weeks wide; such views use seeded buckets.
LONG_TTL_SECONDS = 7 * DAY_SECONDS
# Spine rows without a usable key or time are spread over this many groups so they do not
# pile up in one task; they never meet feature rows.
_UNKEYED_SPREAD = 1024
#: Rows of one key and bucket that a task may have to sort, about.
TASK_ROWS = 5_000_000
#: Equal parts of a bucket at which it may be cut.
_SLOTS = 1024


def _plan_buckets(ttl: int | None, bucket_seconds: int | None) -> tuple[int, bool]:
    """Time bucket width in seconds, and whether buckets are seeded from earlier ones.

    A TTL of up to a week gets buckets four TTLs wide (a quarter of the feature rows are
    copied into the next bucket), at least an hour. Seeded buckets can have any width; a day
    keeps a hot key's rows per window task to one day's worth while the seed window sees one
    row per key and day. ``bucket_seconds`` sets the width; narrower than the TTL, buckets
    are seeded.
    """
    if bucket_seconds:
        width = int(bucket_seconds)
        return width, not ttl or width < ttl
    if ttl and ttl <= LONG_TTL_SECONDS:
        return max(4 * ttl, 3600), False
    return DAY_SECONDS, True


def spine_time_range(spine: DataFrame, ts: str) -> tuple[datetime | None, datetime | None]:
    """The spine's first and last time (UTC), or nulls if it has none. Runs one small aggregate."""
    stamp = F.col(ts).cast(T.TimestampType())
    row = spine.agg(F.unix_micros(F.min(stamp)).alias("first"), F.unix_micros(F.max(stamp)).alias("last")).first()
    return tuple(None if v is None else from_micros(v) for v in row)


def matchable_range(
    spine_range: tuple[datetime | None, datetime | None], ttl_seconds: int | None
) -> tuple[datetime | None, datetime | None]:
    """First and last event time that a match can have, both inclusive; null where there is no bound."""
    first, last = spine_range
    return (first - timedelta(seconds=ttl_seconds) if first and ttl_seconds else None), last


@dataclass(frozen=True)
class History:
    """Feature rows to match, and how their columns are called in the result.

    ``match_indicator``, when given, names a boolean column that tells whether a row matched
    (even one holding nulls).
    """

    rows: DataFrame
    event_ts: str
    columns: Sequence[str]
    created_ts: str | None = None
    ttl_seconds: int | None = None
    output_names: Mapping[str, str] = field(default_factory=dict)
    match_indicator: str | None = None

    @property
    def outputs(self) -> list[str]:
        return [self.output_names.get(c, c) for c in self.columns] + ([self.match_indicator] if self.match_indicator else [])


def point_in_time_join(
    spine: DataFrame,
    features: DataFrame,
    *,
    join_keys: Sequence[str],
    feature_ts: str,
    feature_columns: Sequence[str],
    created_ts: str | None = None,
    spine_ts: str = "event_timestamp",
    spine_keys: Sequence[str] | None = None,
    ttl_seconds: int | None = None,
    output_names: dict[str, str] | None = None,
    match_indicator: str | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Attach ``feature_columns`` of the as-of match to every spine row.

    ``spine_keys`` names the spine's key columns when they differ from ``join_keys``.
    ``output_names`` renames features in the output.
    """
    history = History(features, feature_ts, feature_columns, created_ts, ttl_seconds, output_names or {}, match_indicator)
    return join_histories(spine, [history], join_keys=join_keys, spine_ts=spine_ts, spine_keys=spine_keys, bucket_seconds=bucket_seconds)


def _check_columns(spine: DataFrame, histories: Sequence[History], join_keys: list[str], spine_keys: list[str], spine_ts: str) -> None:
    if len(spine_keys) != len(join_keys):
        raise DefinitionError("spine_keys and join_keys differ in length")
    missing = [c for c in spine_keys + [spine_ts] if c not in spine.columns]
    if missing:
        raise DefinitionError(f"spine lacks column(s) {missing}")
    for h in histories:
        missing = [c for c in [*join_keys, h.event_ts, *h.columns] + ([h.created_ts] if h.created_ts else []) if c not in h.rows.columns]
        if missing:
            raise DefinitionError(f"feature table lacks column(s) {missing}")
    outputs = [c for h in histories for c in h.outputs]
    clash = [c for c in outputs if c in spine.columns]
    if clash or len(set(outputs)) != len(outputs):
        raise DefinitionError(f"output column name(s) collide: {clash or outputs}")


def _may_hold(rows: DataFrame, count: int) -> bool:
    """Whether the planner's size estimate leaves room for so many rows, at 16 bytes each."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > 16 * count


def _crowded_buckets(sides: Sequence[DataFrame], keys: list[str], width_us: int) -> DataFrame | None:
    """Key and bucket of all that hold more than ``TASK_ROWS`` rows, with the slots at which to
    cut them (``__cuts``), or None. Slots are ``_SLOTS`` equal parts of a bucket."""
    slots = reduce(DataFrame.unionByName, [df.select(*keys, "__b", _slot(width_us).alias("__slot")) for df in sides])
    counts = slots.groupBy(*keys, "__b", "__slot").count()
    bucket = Window.partitionBy(*keys, "__b")
    before = F.sum("count").over(bucket.orderBy("__slot")) - F.col("count")
    full = counts.select("*", F.sum("count").over(bucket).alias("__all"), F.floor(before / F.lit(TASK_ROWS)).alias("__part")).where(F.col("__all") > TASK_ROWS)
    starts = full.groupBy(*keys, "__b", "__part").agg(F.min("__slot").alias("__slot"))
    path = work_dir(slots.sparkSession, "crowded-buckets")
    starts.groupBy(*keys, "__b").agg(F.array_sort(F.collect_list("__slot")).alias("__cuts")).write.parquet(path)
    cuts = slots.sparkSession.read.parquet(path)
    return None if cuts.isEmpty() else cuts


def _slot(width_us: int) -> Column:
    return F.floor(F.pmod(F.unix_micros("__ts"), F.lit(width_us)) * F.lit(_SLOTS) / F.lit(width_us))


def join_histories(
    spine: DataFrame,
    histories: Sequence[History],
    *,
    join_keys: Sequence[str],
    spine_ts: str = "event_timestamp",
    spine_keys: Sequence[str] | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Attach the as-of matches of several histories with the same keys to every spine row, all
    in one pass over the spine. Each history has its own TTL."""
    join_keys = list(join_keys)
    spine_keys = list(spine_keys) if spine_keys else join_keys
    _check_columns(spine, histories, join_keys, spine_keys, spine_ts)
    ttls = [int(h.ttl_seconds) if h.ttl_seconds else None for h in histories]
    plans = [_plan_buckets(ttl, bucket_seconds) for ttl in ttls]
    seeded = any(s for _, s in plans)
    width_us = MICROS_PER_SECOND * max(w for w, s in plans if s == seeded)
    kcols = [f"__k{i}" for i in range(len(join_keys))]
    fcols = [f"__f{i}" for i in range(len(histories))]
    bucket = F.floor(F.unix_micros("__ts") / F.lit(width_us)).alias("__b")

    def feature_side(h: History, name: str) -> DataFrame:
        keyed = h.rows.where(F.col(h.event_ts).isNotNull() & F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in join_keys)))
        rows = keyed.select(
            *[F.col(k).cast(ktypes[i]).alias(kcols[i]) for i, k in enumerate(join_keys)],
            F.col(h.event_ts).alias("__ts"),
            (F.col(h.created_ts) if h.created_ts else F.lit(None)).cast(T.TimestampType()).alias("__cr"),
            F.struct(F.col(h.event_ts).alias("__mts"), *[F.col(c) for c in h.columns]).alias(name),
        )
        return rows.select("*", bucket)

    ktypes = [histories[0].rows.schema[k].dataType for k in join_keys]
    sides = [feature_side(h, name) for h, name in zip(histories, fcols)]
    spine_key_cols = [cast_key(F.col(sk), spine.schema[sk].dataType, t).alias(kc) for sk, t, kc in zip(spine_keys, ktypes, kcols)]
    sp = spine.select(*spine_key_cols, F.col(spine_ts).cast(T.TimestampType()).alias("__ts"), F.struct(*[F.col(c) for c in spine.columns]).alias("__sp"))
    usable = F.col("__ts").isNotNull() & F.expr(" AND ".join(f"{kc} IS NOT NULL" for kc in kcols))
    sp = sp.withColumn("__b", F.when(usable, bucket).otherwise(-F.lit(1) - F.pmod(F.xxhash64("__sp"), F.lit(_UNKEYED_SPREAD))))

    if any(_may_hold(df, TASK_ROWS) for df in [*sides, sp]):
        cuts = _crowded_buckets([*sides, sp.where(usable)], kcols, width_us)
        if cuts is not None:
            part = F.coalesce(F.size(F.filter("__cuts", lambda cut: cut <= _slot(width_us))) - 1, F.lit(0))

            def refined(df: DataFrame) -> DataFrame:
                joined = df.join(cuts, [*kcols, "__b"], "left")
                return joined.withColumn("__b", F.col("__b") * _SLOTS + part).select(*df.columns)

            sides, sp, seeded = [refined(df) for df in sides], refined(sp), True

    if not seeded:
        for i, ttl in enumerate(ttls):
            spill = F.unix_micros("__ts") + F.lit(ttl * MICROS_PER_SECOND) >= (F.col("__b") + 1) * F.lit(width_us)
            sides[i] = sides[i].withColumn("__b", F.explode(F.when(spill, F.array("__b", F.col("__b") + 1)).otherwise(F.array("__b"))))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)

    if seeded:
        # One partial aggregate over both sides gives, per key and bucket, the newest feature
        # rows and whether any spine row needs a seed there; max_by skips rows without an order.
        marks = rows.withColumn("__wants", F.lit(False)).unionByName(
            sp.where(usable).select(*kcols, "__b", F.lit(True).alias("__wants")), allowMissingColumns=True)
        newest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.struct("__ts", "__cr", f))).alias(f) for f in fcols]
        per_bucket = marks.groupBy(*kcols, "__b").agg(*newest, F.bool_or("__wants").alias("__wants"))
        before = Window.partitionBy(*kcols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        carried = per_bucket.select(*kcols, "__b", "__wants", *[F.last(f, ignorenulls=True).over(before).alias(f) for f in fcols])
        times = [F.col(f"{f}.__mts") for f in fcols]
        earliest = (F.greatest(*times) if len(times) > 1 else times[0]).alias("__ts")
        seeds = carried.select(*kcols, "__b", "__wants", earliest, *fcols).where("__wants and __ts is not null").drop("__wants")
        rows = rows.unionByName(seeds, allowMissingColumns=True)

    w = (
        Window.partitionBy(*kcols, "__b")
        .orderBy(F.col("__ts").asc_nulls_first(), F.col("__side"), F.col("__cr").asc_nulls_first(), *[F.col(f).asc_nulls_first() for f in fcols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = rows.withColumn("__side", F.lit(0)).unionByName(sp.withColumn("__side", F.lit(1)), allowMissingColumns=True)
    joined = both.withColumns({f"__m{i}": F.last(f, ignorenulls=True).over(w) for i, f in enumerate(fcols)}).where(F.col("__side") == 1)
    select = [F.col(f"__sp.`{c}`").alias(c) for c in spine.columns]
    for i, (h, ttl) in enumerate(zip(histories, ttls)):
        hit = F.col(f"__m{i}").isNotNull()
        if ttl:
            hit = hit & (F.unix_micros(f"__m{i}.__mts") >= F.unix_micros("__ts") - F.lit(ttl * MICROS_PER_SECOND))
        hit = F.coalesce(hit, F.lit(False))
        select += [F.when(hit, F.col(f"__m{i}.`{c}`")).alias(h.output_names.get(c, c)) for c in h.columns]
        if h.match_indicator:
            select.append(hit.alias(h.match_indicator))
    return joined.select(*select)
