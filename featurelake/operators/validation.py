"""Row checks and dataset constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_range_or_null(c: Column, low: float | None = None, high: float | None = None) -> Column:
    """True for null or an in-range value; NaN and out-of-range values are false."""
    ok = ~F.isnan(c.cast("double"))
    if low is not None:
        ok = ok & (c >= F.lit(low))
    if high is not None:
        ok = ok & (c <= F.lit(high))
    return c.isNull() | ok


def validate_rows(df: DataFrame, check: Column, drop_invalid: bool = False, flag: str = "valid") -> DataFrame:
    """Add a boolean ``flag`` column from a row check; optionally keep only passing rows.

    ``check`` is any boolean column expression (a built-in expression or a vectorized
    ``pandas_udf``); a null result counts as failing.
    """
    out = df.withColumn(flag, F.coalesce(check, F.lit(False)))
    return out.where(F.col(flag)) if drop_invalid else out


@dataclass(frozen=True)
class Constraint:
    """A dataset constraint.

    ``kind`` is ``presence`` (violation: null), ``range`` (violation: NaN or outside
    ``[low, high]``; null is not a violation), ``domain`` (violation: a non-null value not in
    ``allowed``), ``domain_mass`` (violation count: values outside ``allowed``, failing when the
    share inside is below ``min_mass``), ``shape`` (violation: a list whose length is outside
    ``[min_length, max_length]``) or ``min_rows``.
    """

    name: str
    feature: str | None
    kind: str
    low: float | None = None
    high: float | None = None
    min_rows: int | None = None
    allowed: tuple = ()
    min_mass: float | None = None
    min_length: int | None = None
    max_length: int | None = None


def validate_dataset(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One row per constraint with its violation count and whether it passed, in one pass.

    For ``min_rows`` the violation count is the shortfall of rows (0 when met).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(constraints):
        if c.kind == "presence":
            aggs.append(F.count_if(F.col(c.feature).isNull()).alias(f"v{i}"))
        elif c.kind == "range":
            aggs.append(F.count_if(~in_range_or_null(F.col(c.feature), c.low, c.high)).alias(f"v{i}"))
        elif c.kind in ("domain", "domain_mass"):
            col = F.col(c.feature)
            aggs.append(F.count_if(col.isNotNull() & ~col.isin(*c.allowed)).alias(f"v{i}"))
            aggs.append(F.count(col).alias(f"n{i}"))
        elif c.kind == "shape":
            size = F.size(F.col(c.feature))
            bad = F.lit(False)
            if c.min_length is not None:
                bad = bad | (size < c.min_length)
            if c.max_length is not None:
                bad = bad | (size > c.max_length)
            aggs.append(F.count_if(F.col(c.feature).isNotNull() & bad).alias(f"v{i}"))
        elif c.kind == "min_rows":
            aggs.append(F.lit(0).alias(f"v{i}"))
        else:
            raise ValueError(f"unknown constraint kind {c.kind!r}")
    row = df.agg(*aggs)
    items = []
    for i, c in enumerate(constraints):
        v = F.col(f"v{i}").cast("bigint")
        passed = v == 0
        if c.kind == "min_rows":
            v = F.greatest(F.lit(int(c.min_rows)) - F.col("__rows"), F.lit(0)).cast("bigint")
            passed = v == 0
        elif c.kind == "domain_mass":
            n = F.col(f"n{i}")
            passed = (n == 0) | ((n - v) / n >= F.lit(float(c.min_mass or 1.0)))
        items.append(F.struct(F.lit(c.name).alias("constraint_name"), F.lit(c.feature).cast("string").alias("feature"),
                              v.alias("violations"), passed.alias("passed")))
    return row.select(F.inline(F.array(*items)))
