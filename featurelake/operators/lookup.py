"""Bulk lookups of serving snapshots for request tables.

A lookup is a left join of requests to a snapshot (one row per key), so every request row
stays, repeated requests included, and an unknown or null key gives null features. The
snapshot holds one row per key, so join size never grows beyond the requests; Spark picks a
broadcast only when its runtime size is under the broadcast threshold, and adaptive skew
handling splits a hot request key.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.types import cast_key

_counter = itertools.count()

PRESENT = "PRESENT"
NOT_FOUND = "NOT_FOUND"
NULL_VALUE = "NULL_VALUE"
OUTSIDE_MAX_AGE = "OUTSIDE_MAX_AGE"


def _is_missing_value(c: Column, dtype) -> Column:
    from pyspark.sql import types as T

    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def lookup(
    requests: DataFrame,
    snapshot: DataFrame,
    *,
    join_keys: Sequence[str],
    features: Sequence[str],
    request_keys: Sequence[str] | None = None,
    output_names: dict[str, str] | None = None,
    statuses: bool = False,
    max_age_seconds: int | None = None,
    as_of: str | None = None,
    event_ts: str = "event_ts",
) -> DataFrame:
    """Attach snapshot features to each request row.

    ``request_keys`` are the request's key columns (the join keys by default); they are cast
    to the snapshot's key types. With ``statuses`` each feature gets ``<name>_status``:
    ``NOT_FOUND`` for a null or unknown key, else ``PRESENT`` (a stored null is present).
    With ``max_age_seconds`` and ``as_of`` (a request column) the status order is
    ``NOT_FOUND``, ``OUTSIDE_MAX_AGE`` (the value is then blanked), ``NULL_VALUE``, ``PRESENT``.
    """
    join_keys = list(join_keys)
    request_keys = list(request_keys) if request_keys else join_keys
    output_names = dict(output_names or {})
    snap_types = {f.name: f.dataType for f in snapshot.schema.fields}
    req_types = {f.name: f.dataType for f in requests.schema.fields}
    tag = f"__lk{next(_counter)}"
    right = snapshot.select(
        *[F.col(k).alias(f"{tag}_k{i}") for i, k in enumerate(join_keys)],
        *[F.col(c).alias(f"{tag}_v_{c}") for c in features],
        *([F.col(event_ts).alias(f"{tag}_ts")] if max_age_seconds is not None else []),
        F.lit(True).alias(f"{tag}_found"),
    )
    left = requests
    conds = []
    for i, (rk, jk) in enumerate(zip(request_keys, join_keys)):
        left = left.withColumn(f"{tag}_rk{i}", cast_key(F.col(rk), req_types[rk], snap_types[jk]))
        conds.append(F.col(f"{tag}_rk{i}") == F.col(f"{tag}_k{i}"))
    joined = left.join(right, on=conds, how="left")
    found = F.coalesce(F.col(f"{tag}_found"), F.lit(False))
    outs = []
    for c in features:
        name = output_names.get(c, c)
        val = F.col(f"{tag}_v_{c}")
        if max_age_seconds is not None and as_of is not None:
            stale = F.unix_micros(F.col(f"{tag}_ts")) < F.unix_micros(F.col(as_of)) - F.lit(int(max_age_seconds) * 1_000_000)
            stale = F.coalesce(stale, F.lit(True))
            outs.append(F.when(found & ~stale, val).alias(name))
            if statuses:
                outs.append(
                    F.when(~found, F.lit(NOT_FOUND))
                    .when(stale, F.lit(OUTSIDE_MAX_AGE))
                    .when(_is_missing_value(val, snap_types[c]), F.lit(NULL_VALUE))
                    .otherwise(F.lit(PRESENT))
                    .alias(f"{name}_status")
                )
        else:
            outs.append(val.alias(name))
            if statuses:
                outs.append(F.when(found, F.lit(PRESENT)).otherwise(F.lit(NOT_FOUND)).alias(f"{name}_status"))
    return joined.select(*requests.columns, *outs)


def feature_vector(columns: Sequence[str], fill: float, dtype: str = "double") -> Column:
    """Pack features, in order, into one numeric array; null and NaN entries become ``fill``."""
    if dtype not in ("double", "bigint"):
        raise ValueError("vectors are double or bigint")
    items = []
    for c in columns:
        v = F.col(c).cast(dtype)
        if dtype == "double":
            v = F.when(~F.isnan(v), v)
        items.append(F.coalesce(v, F.lit(fill).cast(dtype)))
    return F.array(*items)
