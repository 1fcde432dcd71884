"""Column-level and filtering jobs over feature tables and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.types import conform_types, parse_integer_key
from featurelake.operators.inference import describe_inferred, infer_view
from featurelake.operators.latest import dedupe_versions, time_range_filter
from featurelake.operators.mapping import apply_field_mapping
from featurelake.operators.ranges import interval_join, restrict_to_entities
from featurelake.plans.catalog import load_registry, table
from featurelake.streaming.messages import parse_messages

DRIVER_COLUMNS = ["driver_id", "datetime", "created", "conv_rate", "acc_rate", "avg_daily_trips"]


def swapped_pair_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair history with customer and driver columns swapped and the event time renamed ``ts``."""
    mapping = {"customer_id": "driver_id", "driver_id": "customer_id", "event_timestamp": "ts"}
    out = apply_field_mapping(table(spark, tables_dir, "pair_trips"), mapping,
                              declared=["driver_id", "customer_id", "ts"])
    return out.select("driver_id", "customer_id", "ts", "created_timestamp", "trips", "cancel_rate")


def driver_stats_first_october_week(spark: SparkSession, tables_dir: str,
                                    start: str = "2026-10-01T00:00:00Z", end: str = "2026-10-08T00:00:00Z") -> DataFrame:
    """Driver statistics rows with ``start <= datetime < end``."""
    return time_range_filter(table(spark, tables_dir, "driver_stats"), "datetime", start, end).select(*DRIVER_COLUMNS)


def driver_stats_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per driver and event time: the version created last."""
    return dedupe_versions(table(spark, tables_dir, "driver_stats"), ["driver_id"], "datetime", "created")


def conformed_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver statistics in their declared value types, NaN turned into null."""
    view = load_registry(spark, tables_dir).view("driver_hourly_stats")
    declared = {f.name: f.value_type for f in view.features}
    return conform_types(table(spark, tables_dir, "driver_stats"), declared).select(*DRIVER_COLUMNS)


def stream_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's event time text, written in mixed zones and styles, as one UTC instant."""
    parsed = parse_messages(table(spark, tables_dir, "feature_stream"))
    return parsed.select("kafka_partition", "msg_offset", "event_ts")


def request_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textual customer keys of lookup requests read as the view's BIGINT key."""
    req = table(spark, tables_dir, "lookup_requests")
    return req.select("request_id", "customer_key", parse_integer_key(F.col("customer_key")).alias("customer_id"))


def orders_driver_stats_windows(spark: SparkSession, tables_dir: str, ttl_seconds: int = 7200) -> DataFrame:
    """Every driver statistics row within each order's TTL window, not only the newest."""
    return interval_join(
        table(spark, tables_dir, "trip_spine"), table(spark, tables_dir, "driver_stats"),
        join_keys=["driver_id"], spine_ts="event_timestamp", feature_ts="datetime", ttl_seconds=ttl_seconds,
        spine_columns=["order_id", "driver_id", "event_timestamp"],
        feature_columns=["datetime", "created", "conv_rate", "acc_rate", "avg_daily_trips"],
    )


def requested_driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver statistics rows of drivers that appear among the lookup requests."""
    return restrict_to_entities(table(spark, tables_dir, "driver_stats"), table(spark, tables_dir, "lookup_requests"),
                                ["driver_id"])


def inferred_pair_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair-history view inferred from its schema: roles and value types of its columns."""
    pairs = table(spark, tables_dir, "pair_trips")
    view = infer_view(pairs.schema, ["customer_id", "driver_id"], created_ts="created_timestamp")
    return describe_inferred(pairs, view)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

SWAPPED_PAIR_COLUMNS_SQL = ("SELECT customer_id AS driver_id, driver_id AS customer_id, event_timestamp AS ts, "
                            "created_timestamp, trips, cancel_rate FROM pair_trips")
DRIVER_STATS_FIRST_OCTOBER_WEEK_SQL = (
    "SELECT driver_id, datetime, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats "
    "WHERE datetime >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-10-08 00:00:00+00'")
DRIVER_STATS_VERSIONS_SQL = (
    "SELECT driver_id, datetime, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats "
    "WHERE datetime IS NOT NULL QUALIFY row_number() OVER (PARTITION BY driver_id, datetime "
    "ORDER BY created DESC NULLS LAST, conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, "
    "avg_daily_trips DESC NULLS LAST) = 1")
CONFORMED_DRIVER_STATS_SQL = (
    "SELECT driver_id, datetime, created, CASE WHEN isnan(conv_rate) THEN NULL ELSE conv_rate END AS conv_rate, "
    "CASE WHEN isnan(acc_rate) THEN NULL ELSE acc_rate END AS acc_rate, avg_daily_trips FROM driver_stats")
REQUEST_CUSTOMER_IDS_SQL = (
    "SELECT request_id, customer_key, CASE WHEN regexp_matches(regexp_replace(customer_key, '^\\s+|\\s+$', '', 'g'), "
    "'^[0-9]+$') THEN TRY_CAST(regexp_replace(customer_key, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS customer_id "
    "FROM lookup_requests")
ORDERS_DRIVER_STATS_WINDOWS_SQL = (
    "SELECT s.order_id, s.driver_id, s.event_timestamp, f.datetime, f.created, f.conv_rate, f.acc_rate, "
    "f.avg_daily_trips FROM trip_spine s JOIN driver_stats f ON f.driver_id = s.driver_id "
    "AND f.datetime <= s.event_timestamp AND f.datetime >= s.event_timestamp - INTERVAL 7200 SECOND")
REQUESTED_DRIVER_HISTORY_SQL = (
    "SELECT * FROM driver_stats d WHERE EXISTS (SELECT 1 FROM lookup_requests r WHERE r.driver_id = d.driver_id)")
