"""Feature statistics: profiles, histograms, quantiles, top values, cross statistics, drift.

Every statistic is a distributed aggregate with partial (map-side) aggregation. Per-feature
results are computed in one pass over the table and reshaped into one row per feature; no
group of raw values is ever collected into one task. Exact medians use a bucketed
selection: each pass is a grouped count over at most ``SELECTION_BUCKETS`` buckets per
feature, and only those bucket counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import work_dir

SELECTION_BUCKETS = 4096
# Approximate quantiles have a rank error of about 1/accuracy of the row count; the median's
# estimated window spans a few times that on each side.
_SKETCH_ACCURACY = 10_000
_MEDIAN_WINDOW = 4 / _SKETCH_ACCURACY


def _valid(c: Column) -> Column:
    """The value as DOUBLE when it is neither null nor NaN, else null."""
    v = c.cast("double")
    return F.when(~F.isnan(v), v)


def _long_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, value)`` rows of valid (non-null, non-NaN) values."""
    items = F.array(*[F.struct(F.lit(f).alias("feature"), _valid(F.col(f)).alias("value")) for f in features])
    return df.select(F.inline(items)).where(F.col("value").isNotNull())


def _range_bucket(value: Column, lo: float, hi: float) -> Column:
    """The number of the equal-width bucket between ``lo`` and ``hi`` that holds the value.

    A range without a finite width splits by sign and into infinite and finite values instead,
    so that the ranges left have one.
    """
    if math.isinf(hi - lo):
        infinity = F.lit(math.inf)
        return F.when(value == -infinity, 0).when(value < 0, 1).when(value < infinity, 2).otherwise(3)
    share = (value - F.lit(lo)) / F.lit(hi - lo)
    return F.least(F.floor(share * F.lit(SELECTION_BUCKETS)), F.lit(SELECTION_BUCKETS - 1)).cast("int")


def exact_kth_values(df: DataFrame, targets: dict[str, list[int]], bounds: dict[str, tuple[float, float]],
                     windows: dict[str, tuple[float, float]] | None = None) -> dict[tuple[str, int], float]:
    """The k-th smallest valid value (1-based) of each feature, exactly.

    ``targets`` maps a feature to its ranks, ``bounds`` to its ``(min, max)``. Each pass counts
    values per equal-width bucket of the current range, picks the bucket holding the rank
    and narrows the range to that bucket's own min and max, until the range is one value.

    ``windows`` optionally gives, per feature, an estimated ``(low, high)`` around the ranks
    (from an approximate quantile). The first pass then buckets only that window finely and
    counts the values below and above it as two outer buckets, so a good estimate saves
    passes and a poor one only costs another pass; the counts, not the estimate, decide.
    """
    state = {(f, k): (bounds[f][0], bounds[f][1], k) for f, ks in targets.items() for k in ks
             if bounds[f][0] is not None}
    result: dict[tuple[str, int], float] = {}
    long = _long_values(df, list(targets))
    first_windows = {f: w for f, w in (windows or {}).items()
                     if w[0] is not None and w[1] is not None and bounds.get(f, (None,))[0] is not None
                     and bounds[f][0] <= w[0] <= w[1] <= bounds[f][1]}
    while True:
        open_ = {}
        for key, (lo, hi, k) in state.items():
            if key in result:
                continue
            if lo == hi:
                result[key] = lo
            else:
                open_[key] = (lo, hi, k)
        if not open_:
            return result
        ranges = {}
        for (f, _), (lo, hi, _) in open_.items():
            ranges.setdefault(f, set()).add((lo, hi))
        parts = []
        for f, rs in ranges.items():
            for j, (lo, hi) in enumerate(sorted(rs)):
                cond = (F.col("feature") == f) & F.col("value").between(lo, hi)
                wlo, whi = first_windows.get(f, (lo, hi))
                inner = _range_bucket(F.col("value"), wlo, whi) if whi > wlo else F.lit(0)
                bucket = F.when(F.col("value") < F.lit(wlo), F.lit(-1)).when(
                    F.col("value") > F.lit(whi), F.lit(SELECTION_BUCKETS)).otherwise(inner).cast("int")
                parts.append((cond, F.lit(f"{f}\u0000{lo!r}\u0000{hi!r}"), bucket))
        range_id = F.coalesce(*[F.when(c, rid) for c, rid, _ in parts])
        bucket = F.coalesce(*[F.when(c, b) for c, _, b in parts])
        counts = (
            long.select(range_id.alias("rid"), bucket.alias("b"), "value")
            .where(F.col("rid").isNotNull())
            .groupBy("rid", "b")
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        per_range: dict[str, list] = {}
        for r in counts:
            per_range.setdefault(r["rid"], []).append(r)
        for (f, k0), (lo, hi, k) in open_.items():
            rows = sorted(per_range.get(f"{f}\u0000{lo!r}\u0000{hi!r}", []), key=lambda r: r["b"])
            seen = 0
            for r in rows:
                if seen + r["n"] >= k:
                    state[(f, k0)] = (r["lo"], r["hi"], k - seen)
                    break
                seen += r["n"]
        first_windows = {}


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows, missing (null), nan, and over the remaining values num_values, mean,
    population std_dev, zeros, min, exact lower median and max (null when no values)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in features:
        v = _valid(F.col(f))
        raw = F.col(f).cast("double")
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"{f}__missing"),
            F.count_if(F.isnan(raw)).alias(f"{f}__nan"),
            F.count(v).alias(f"{f}__n"),
            F.avg(v).alias(f"{f}__mean"),
            F.stddev_pop(v).alias(f"{f}__std"),
            F.count_if(v == 0).alias(f"{f}__zeros"),
            F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
            # an estimated window around the median, computed in the same pass
            F.percentile_approx(v, [0.5 - _MEDIAN_WINDOW, 0.5 + _MEDIAN_WINDOW], _SKETCH_ACCURACY).alias(f"{f}__win"),
        ]
    stats = df.agg(*aggs).collect()[0]
    targets = {f: [max(1, math.ceil(stats[f"{f}__n"] / 2))] for f in features if stats[f"{f}__n"]}
    bounds = {f: (stats[f"{f}__min"], stats[f"{f}__max"]) for f in targets}
    windows = {f: tuple(stats[f"{f}__win"]) for f in targets if stats[f"{f}__win"]}
    medians = exact_kth_values(df, targets, bounds, windows) if targets else {}
    rows = []
    for f in features:
        n = stats[f"{f}__n"]
        rows.append((
            f, stats["__rows"], stats[f"{f}__missing"], stats[f"{f}__nan"], n,
            stats[f"{f}__mean"], stats[f"{f}__std"] if n else None, stats[f"{f}__zeros"] if n else None,
            stats[f"{f}__min"], medians.get((f, targets[f][0])) if n else None, stats[f"{f}__max"],
        ))
    schema = ("feature string, rows bigint, missing bigint, nan bigint, num_values bigint, mean double, "
              "std_dev double, zeros bigint, min double, median double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def feature_histogram(df: DataFrame, features: Sequence[str], buckets: int = 10) -> DataFrame:
    """Equal-width histograms from min to max over valid values, plus a NaN-count row.

    Bucket ``i`` covers ``[low, high)``; the last also holds the maximum; a constant feature
    has all values in bucket 0. Empty buckets are reported with count 0.
    """
    spark = df.sparkSession
    bounds = df.agg(*[x for f in features for x in (F.min(_valid(F.col(f))).alias(f"{f}__lo"),
                                                   F.max(_valid(F.col(f))).alias(f"{f}__hi"))]).collect()[0]
    parts = []
    for f in features:
        lo, hi = bounds[f"{f}__lo"], bounds[f"{f}__hi"]
        v = _valid(F.col(f))
        if lo is None:
            b = F.lit(None).cast("int")
        elif hi == lo:
            b = F.when(v.isNotNull(), F.lit(0))
        else:
            # least() skips nulls, so null and NaN values are kept out explicitly
            b = F.when(v.isNotNull(), F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)),
                                              F.lit(buckets - 1))).cast("int")
        is_nan = F.isnan(F.col(f).cast("double"))
        parts.append(F.struct(F.lit(f).alias("feature"), b.alias("bucket"), is_nan.alias("nan")))
    counts = (
        df.select(F.inline(F.array(*parts)))
        .where(F.col("bucket").isNotNull() | F.col("nan"))
        .groupBy("feature", "bucket")
        .agg(F.count("*").alias("count"))
    )
    frame = []
    for f in features:
        lo, hi = bounds[f"{f}__lo"], bounds[f"{f}__hi"]
        for i in range(buckets):
            if lo is None:
                frame.append((f, i, None, None))
            elif hi == lo:
                frame.append((f, i, float(lo), float(hi)))
            else:
                w = (hi - lo) / buckets
                frame.append((f, i, lo + i * w, hi if i == buckets - 1 else lo + (i + 1) * w))
        frame.append((f, None, None, None))
    grid = spark.createDataFrame(frame, "feature string, bucket int, low double, high double")
    return grid.join(counts, on=[grid.feature == counts.feature, grid.bucket.eqNullSafe(counts.bucket)], how="left").select(
        grid.feature, grid.bucket, "low", "high", F.coalesce(counts["count"], F.lit(0)).alias("count")
    )


def feature_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float] | None = None,
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per feature over valid values (rank error about 1/accuracy)."""
    probs = list(probs or [round(0.1 * i, 1) for i in range(1, 10)])
    row = df.agg(*[F.percentile_approx(_valid(F.col(f)), probs, accuracy).alias(f) for f in features])
    items = [F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].alias("value"))
             for f in features for i, q in enumerate(probs)]
    return row.select(F.inline(F.array(*items)))


def feature_top_values(df: DataFrame, feature: str, k: int = 10, with_length: bool = False) -> DataFrame:
    """Most frequent non-null values with ranks (count descending, smaller value first) and
    the number of distinct values; ``with_length`` adds the mean length of the values as text."""
    grouped = df.where(F.col(feature).isNotNull()).groupBy(feature).agg(F.count("*").alias("count"))
    distinct = grouped.agg(F.count("*")).scalar()
    top = grouped.orderBy(F.col("count").desc(), F.col(feature).asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(feature).asc())).cast("int"),
    )
    mean_len = df.where(F.col(feature).isNotNull()).agg(F.avg(F.length(F.col(feature).cast("string")))).scalar()
    return ranked.select("rank", F.col(feature).cast("string").alias("value"), "count", distinct.alias("distinct"),
                         mean_len.alias("mean_length")) if with_length else ranked.select(
        "rank", F.col(feature).cast("string").alias("value"), "count", distinct.alias("distinct"))


def feature_cross_stats(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per pair over rows where both are valid: n, Pearson correlation, population covariance."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = _valid(F.col(x)).isNotNull() & _valid(F.col(y)).isNotNull()
        vx, vy = F.when(both, _valid(F.col(x))), F.when(both, _valid(F.col(y)))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(vx, vy).alias(f"r{i}"), F.covar_pop(vx, vy).alias(f"c{i}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), F.col(f"n{i}").alias("n"),
                      F.col(f"r{i}").alias("correlation"), F.col(f"c{i}").alias("covariance"))
             for i, (x, y) in enumerate(pairs)]
    return row.select(F.inline(F.array(*items)))


def value_counts(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """How often each non-null value occurs in its group, as ``__n``.

    The counts are written once, so that what is derived from them doesn't read ``df`` again.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("__n"))
    path = work_dir(df.sparkSession, "value-counts")
    counts.write.parquet(path)
    return df.sparkSession.read.schema(counts.schema).parquet(path)


def shares(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Share of each value within its group, from :func:`value_counts`."""
    totals = counts.groupBy(*group).agg(F.sum("__n").alias("__total"))
    return counts.join(totals, on=list(group)).select(*group, value, (F.col("__n") / F.col("__total")).alias("share"))


def linf_distance(p: DataFrame, q: DataFrame, value: str, pair: Sequence[str] = ()) -> DataFrame:
    """L-infinity distance between two share tables; a value missing on one side counts 0.

    Implemented as a union and a grouped sum (no outer join): each side contributes
    ``+share`` or ``-share`` per value.
    """
    pair = list(pair)
    both = p.select(*pair, value, F.col("share").alias("d")).unionByName(
        q.select(*pair, value, (-F.col("share")).alias("d"))
    )
    return both.groupBy(*pair, value).agg(F.abs(F.sum("d")).alias("diff")).groupBy(*pair).agg(
        F.max("diff").alias("linf")
    )


def monthly_drift(df: DataFrame, value: str, ts: str) -> DataFrame:
    """L-infinity distance between the value distributions of consecutive calendar months."""
    from featurelake.functions.timestamps import utc_date

    base = df.where(F.col(ts).isNotNull()).select(F.trunc(utc_date(F.col(ts)), "month").alias("month"), value)
    sh = shares(value_counts(base, ["month"], value), ["month"], value)
    months = sh.select("month").distinct()
    a = sh.select(F.col("month").alias("month_a"), F.add_months("month", 1).alias("month_b"), value, "share")
    b = sh.select(F.add_months("month", -1).alias("month_a"), F.col("month").alias("month_b"), value, "share")
    present_a = months.select(F.col("month").alias("month_a"))
    present_b = months.select(F.col("month").alias("month_b"))
    a = a.join(present_b, "month_b", "left_semi")
    b = b.join(present_a, "month_a", "left_semi")
    out = linf_distance(a, b, value, ["month_a", "month_b"])
    return out.select(F.date_format("month_a", "yyyy-MM").alias("month_a"), F.date_format("month_b", "yyyy-MM").alias("month_b"), "linf")


def categorical_lift(df: DataFrame, x: str, y: str) -> DataFrame:
    """Lift of each pair of values: ``P(x=a, y=b) / (P(x=a) P(y=b))`` over rows with both non-null.

    Joint counts are one grouped aggregate; the marginals come from summing them, so the table
    never holds more than one row per observed pair.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    joint = both.groupBy(x, y).agg(F.count("*").alias("n_xy"))
    px = joint.groupBy(x).agg(F.sum("n_xy").alias("n_x"))
    py = joint.groupBy(y).agg(F.sum("n_xy").alias("n_y"))
    total = joint.agg(F.sum("n_xy").alias("n")).scalar()
    return (joint.join(px, x).join(py, y)
            .select(F.col(x).cast("string").alias("x_value"), F.col(y).cast("string").alias("y_value"),
                    "n_xy", (F.col("n_xy") * total / (F.col("n_x") * F.col("n_y"))).alias("lift")))


def weighted_profile(df: DataFrame, features: Sequence[str], weight: str) -> DataFrame:
    """Weighted count, mean, population deviation and lower weighted median per feature.

    The median is the smallest value whose cumulative weight reaches half the total, found by
    bucketed selection (grouped weight sums per bucket; no task holds all values).
    """
    spark = df.sparkSession
    rows = []
    for f in features:
        v, w = _valid(F.col(f)), F.col(weight).cast("double")
        ok = v.isNotNull() & w.isNotNull() & (w > 0)
        base = df.where(ok).select(v.alias("v"), w.alias("w"))
        s = base.agg(F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("v")).alias("swx"),
                     F.sum(F.col("w") * F.col("v") * F.col("v")).alias("swxx")).first()
        if not s["sw"]:
            rows.append((f, 0.0, None, None, None))
            continue
        mean = s["swx"] / s["sw"]
        var = max(s["swxx"] / s["sw"] - mean * mean, 0.0)
        median = weighted_quantile(base, "v", "w", s["sw"] / 2)
        rows.append((f, float(s["sw"]), mean, math.sqrt(var), median))
    return spark.createDataFrame(rows, "feature string, weight_sum double, mean double, std_dev double, median double")


def byte_lengths(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per string or binary feature: non-null count and mean, min and max length in bytes."""
    aggs = []
    for f in features:
        n = F.octet_length(F.col(f))
        aggs += [F.count(n).alias(f"{f}__n"), F.avg(n).alias(f"{f}__mean"), F.min(n).alias(f"{f}__min"),
                 F.max(n).alias(f"{f}__max")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("num_values"),
                      F.col(f"{f}__mean").alias("mean_bytes"), F.col(f"{f}__min").cast("bigint").alias("min_bytes"),
                      F.col(f"{f}__max").cast("bigint").alias("max_bytes")) for f in features]
    return row.select(F.inline(F.array(*items)))


def weighted_quantile(df: DataFrame, value: str, weight: str, target: float) -> float | None:
    """Smallest value whose cumulative weight (values in ascending order) reaches ``target``.

    Each pass sums weights per equal-width bucket of the current range and narrows to the
    bucket where the running sum crosses the target, until the range is one value.
    """
    b = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi, need = b["lo"], b["hi"], target
    if lo is None:
        return None
    while lo != hi:
        rows = (df.where(F.col(value).between(lo, hi)).groupBy(_range_bucket(F.col(value), lo, hi).alias("b"))
                .agg(F.sum(weight).alias("w"), F.min(value).alias("lo"), F.max(value).alias("hi")).collect())
        seen = 0.0
        for r in sorted(rows, key=lambda r: r["b"]):
            if seen + r["w"] >= need:
                lo, hi, need = r["lo"], r["hi"], need - seen
                break
            seen += r["w"]
        else:
            return hi
    return lo
