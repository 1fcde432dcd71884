"""Newest row per key, and one version per key and event time.

Both are one grouped aggregate: ``max_by`` of the whole row ordered by
``(event time, created time)``. Struct ordering puts a null created time lowest. The
aggregate is partial, so each map task sends at most one row per key: a hot key does not
become a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.timestamps import ts_lit
from featurelake.model import DefinitionError


def time_range_filter(
    df: DataFrame,
    ts: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    end_inclusive: bool = False,
) -> DataFrame:
    """Rows with ``start <= ts < end`` (``<= end`` when ``end_inclusive``); null times drop.

    The predicate is on the raw column with literal bounds, so it reaches the Parquet scan.
    """
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= ts_lit(start))
    if end is not None:
        cond = cond & ((F.col(ts) <= ts_lit(end)) if end_inclusive else (F.col(ts) < ts_lit(end)))
    return df.where(cond)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    event_ts: str,
    created_ts: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    end_inclusive: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Each key's newest row by event time, then created time (null lowest), within a range.

    Rows with a null event time or key are dropped; with no keys the whole table's newest row
    is returned. Full ties go to the greatest row, so the result is deterministic.
    ``columns`` picks the payload (all columns by default).
    """
    keys = list(keys)
    missing = [c for c in keys + [event_ts] + ([created_ts] if created_ts else []) if c not in df.columns]
    if missing:
        raise DefinitionError(f"missing column(s) {missing}")
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    df = time_range_filter(df, event_ts, start, end, end_inclusive)
    if not keys:
        order = [F.col(event_ts).desc()] + ([F.col(created_ts).desc_nulls_last()] if created_ts else [])
        return df.orderBy(*order).limit(1).select(*columns)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    payload = F.struct(*[F.col(c) for c in columns])
    # full ties go to the greatest row, so a recomputed task picks the same row
    order = F.struct(F.col(event_ts), (F.col(created_ts) if created_ts else F.lit(None)), payload)
    return df.groupBy(*keys).agg(F.max_by(payload, order).alias("__row")).select(
        *keys, *[F.col(f"__row.`{c}`").alias(c) for c in columns]
    )


def dedupe_versions(df: DataFrame, keys: Sequence[str], event_ts: str, created_ts: str | None) -> DataFrame:
    """One row per key and non-null event time: the one created last (null created lowest).

    Values are copied from that one row, never combined across versions; full ties go to
    the greatest row.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != event_ts]
    base = df.where(F.col(event_ts).isNotNull())
    payload = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(created_ts) if created_ts else F.lit(None), payload)
    return base.groupBy(*keys, event_ts).agg(
        F.max_by(payload, order).alias("__row")
    ).select(*[F.col(c) for c in df.columns if c in keys or c == event_ts], *[F.col(f"__row.`{c}`").alias(c) for c in others]).select(*df.columns)
