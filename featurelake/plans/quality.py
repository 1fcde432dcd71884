"""Statistics and validation jobs over driver statistics, training sets and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.stats import (
    feature_cross_stats, feature_histogram, feature_profile, feature_quantiles, feature_top_values, linf_distance,
    monthly_drift, shares, value_counts,
)
from featurelake.operators.validation import Constraint, in_range_or_null, validate_dataset, validate_rows
from featurelake.plans.catalog import table

NUMERIC = ["conv_rate", "acc_rate", "avg_daily_trips"]


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "driver_stats")


def driver_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and value counts, mean, deviation, zeros, min, median and max per feature."""
    return feature_profile(_stats(spark, tables_dir), NUMERIC)


def driver_feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width buckets per numeric feature, with NaN counted apart."""
    return feature_histogram(_stats(spark, tables_dir), NUMERIC, buckets=10)


def driver_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles per numeric feature."""
    return feature_quantiles(_stats(spark, tables_dir), NUMERIC)


def trips_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent avg_daily_trips values with ranks and the distinct count."""
    return feature_top_values(_stats(spark, tables_dir), "avg_daily_trips", k=10)


def driver_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and covariance of each pair of numeric features."""
    pairs = [("conv_rate", "acc_rate"), ("conv_rate", "avg_daily_trips"), ("acc_rate", "avg_daily_trips")]
    return feature_cross_stats(_stats(spark, tables_dir), pairs)


DRIVER_CONSTRAINTS = [
    Constraint("presence", "datetime", "presence"),
    Constraint("presence", "created", "presence"),
    Constraint("range", "conv_rate", "range", 0.0, 1.0),
    Constraint("range", "acc_rate", "range", 0.0, 1.0),
    Constraint("range", "avg_daily_trips", "range", 0.0, None),
    Constraint("min_rows", None, "min_rows", min_rows=1),
]


def validate_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, range and row-count constraints on driver statistics, one row each."""
    return validate_dataset(_stats(spark, tables_dir), DRIVER_CONSTRAINTS)


def driver_row_check():
    """The row check for driver statistics: a time, rates in [0, 1] or null, trips >= 0 or null."""
    return (F.col("datetime").isNotNull() & in_range_or_null(F.col("conv_rate"), 0.0, 1.0)
            & in_range_or_null(F.col("acc_rate"), 0.0, 1.0) & in_range_or_null(F.col("avg_daily_trips"), 0.0, None))


def flag_driver_rows(spark: SparkSession, tables_dir: str, drop_invalid: bool = False) -> DataFrame:
    """Every driver statistics row with ``valid`` telling whether it passes the row check."""
    return validate_rows(_stats(spark, tables_dir), driver_row_check(), drop_invalid=drop_invalid)


def trips_monthly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L-infinity distance of avg_daily_trips between consecutive calendar months."""
    return monthly_drift(_stats(spark, tables_dir), "avg_daily_trips", "datetime")


def trips_training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L-infinity distance of avg_daily_trips between training-set and lookup values."""
    from featurelake.plans.retrieval import orders_with_driver_stats
    from featurelake.plans.serving import lookup_driver_stats

    train = orders_with_driver_stats(spark, tables_dir).select(F.lit("training").alias("side"), "avg_daily_trips")
    serve = lookup_driver_stats(spark, tables_dir).select(F.lit("serving").alias("side"), "avg_daily_trips")
    counts = value_counts(train.unionByName(serve), ["side"], "avg_daily_trips")
    found = shares(counts, ["side"], "avg_daily_trips")
    dist = linf_distance(found.where("side = 'training'"), found.where("side = 'serving'"), "avg_daily_trips")
    sizes = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("__n"))), F.lit(0)).alias(f"{side}_n")
             for side in ("training", "serving")]
    return counts.agg(*sizes).select("*", F.coalesce(dist.scalar(), F.lit(0.0)).alias("linf"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

def _valid(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c != "avg_daily_trips" else c


DRIVER_FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE isnan({f})) AS nan, count({_valid(f)}) AS num_values, avg({_valid(f)}) AS mean, "
    f"stddev_pop({_valid(f)}) AS std_dev, CASE WHEN count({_valid(f)}) > 0 THEN count(*) FILTER (WHERE {_valid(f)} = 0) END AS zeros, "
    f"min({_valid(f)}) AS min, quantile_disc({_valid(f)}, 0.5) AS median, max({_valid(f)}) AS max FROM driver_stats"
    for f in NUMERIC)
TRIPS_TOP_VALUES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, avg_daily_trips) AS INT) AS rank, "
    "CAST(avg_daily_trips AS VARCHAR) AS value, count, (SELECT count(DISTINCT avg_daily_trips) FROM driver_stats) AS distinct "
    "FROM (SELECT avg_daily_trips, count(*) AS count FROM driver_stats WHERE avg_daily_trips IS NOT NULL GROUP BY 1) "
    "ORDER BY count DESC, avg_daily_trips LIMIT 10")
DRIVER_FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, count(*) AS n, corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) AS correlation, "
    f"covar_pop(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) AS covariance FROM driver_stats "
    f"WHERE {_valid(x)} IS NOT NULL AND {_valid(y)} IS NOT NULL"
    for x, y in (("conv_rate", "acc_rate"), ("conv_rate", "avg_daily_trips"), ("acc_rate", "avg_daily_trips")))
VALIDATE_DRIVER_STATS_SQL = (
    "SELECT * FROM (SELECT 'presence' AS constraint_name, 'datetime' AS feature, count(*) FILTER (WHERE datetime IS NULL) AS violations FROM driver_stats "
    "UNION ALL SELECT 'presence', 'created', count(*) FILTER (WHERE created IS NULL) FROM driver_stats "
    "UNION ALL SELECT 'range', 'conv_rate', count(*) FILTER (WHERE isnan(conv_rate) OR conv_rate < 0 OR conv_rate > 1) FROM driver_stats "
    "UNION ALL SELECT 'range', 'acc_rate', count(*) FILTER (WHERE isnan(acc_rate) OR acc_rate < 0 OR acc_rate > 1) FROM driver_stats "
    "UNION ALL SELECT 'range', 'avg_daily_trips', count(*) FILTER (WHERE avg_daily_trips < 0) FROM driver_stats "
    "UNION ALL SELECT 'min_rows', NULL, CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END FROM driver_stats) "
    ", LATERAL (SELECT violations = 0 AS passed)")
FLAG_DRIVER_ROWS_SQL = (
    "SELECT *, coalesce(datetime IS NOT NULL AND (conv_rate IS NULL OR (NOT isnan(conv_rate) AND conv_rate BETWEEN 0 AND 1)) "
    "AND (acc_rate IS NULL OR (NOT isnan(acc_rate) AND acc_rate BETWEEN 0 AND 1)) "
    "AND (avg_daily_trips IS NULL OR avg_daily_trips >= 0), false) AS valid FROM driver_stats")
TRIPS_MONTHLY_DRIFT_SQL = (
    "WITH c AS (SELECT strftime(datetime AT TIME ZONE 'UTC', '%Y-%m') AS m, avg_daily_trips AS v, count(*) AS n "
    "FROM driver_stats WHERE datetime IS NOT NULL AND avg_daily_trips IS NOT NULL GROUP BY 1, 2), "
    "p AS (SELECT m, v, n / sum(n) OVER (PARTITION BY m) AS share FROM c), "
    "months AS (SELECT DISTINCT m FROM p), "
    "pairs AS (SELECT a.m AS ma, b.m AS mb FROM months a JOIN months b "
    "ON strftime(CAST(a.m || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = b.m), "
    "vals AS (SELECT ma, mb, v FROM pairs JOIN p ON p.m = pairs.ma UNION SELECT ma, mb, v FROM pairs JOIN p ON p.m = pairs.mb) "
    "SELECT ma AS month_a, mb AS month_b, max(abs(coalesce(pa.share, 0) - coalesce(pb.share, 0))) AS linf FROM vals "
    "LEFT JOIN p pa ON pa.m = vals.ma AND pa.v = vals.v LEFT JOIN p pb ON pb.m = vals.mb AND pb.v = vals.v GROUP BY 1, 2")
