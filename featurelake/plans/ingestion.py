"""Scanning, ingesting, staging, exporting and publishing jobs over a folder of tables.

Each job writes into its own new folder below the session's shared root and reads the
written data back, so what it returns is what a later reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.timestamps import ts_lit
from featurelake.plans.catalog import load_registry, table
from featurelake.session import unique_table_name, work_dir
from featurelake.sources.files import read_ingest_input, scan_parquet, scan_table
from featurelake.sources.ingest import (
    export_dataset, ingest_append, ingest_partitioned, ingest_table, read_ingested_table, stage_entities,
)
from featurelake.sources.publish import publish, topic_records

PROFILE_COLUMNS = ["customer_id", "datetime", "created", "current_balance", "avg_passenger_count", "lifetime_trip_count"]
PAIR_COLUMNS = ["customer_id", "driver_id", "event_timestamp", "created_timestamp", "trips", "cancel_rate"]


def scan_driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver view's history read from Parquet with its declared columns."""
    view = load_registry(spark, tables_dir).view("driver_hourly_stats")
    declared = list(view.join_keys) + [view.event_ts, view.created_ts] + [f.name for f in view.features]
    return scan_parquet(spark, view.source.path, declared)


def scan_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer profiles saved as a catalog table and scanned back."""
    name = unique_table_name("customer_profile")
    table(spark, tables_dir, "customer_profile").write.format("parquet").option(
        "path", work_dir(spark, "catalog")).saveAsTable(name)
    return scan_table(spark, name).select(*PROFILE_COLUMNS)


def pair_history_from_files(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """Pair history written as CSV, JSON lines or Parquet and read back by file extension."""
    src = table(spark, tables_dir, "pair_trips")
    root = work_dir(spark, "ingest_input")
    path = f"{root}/x.{fmt}"
    if fmt == "csv":
        src.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    elif fmt == "json":
        src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    else:
        src.write.parquet(path)
    return read_ingest_input(spark, path, ["customer_id", "driver_id", "event_timestamp", "trips", "cancel_rate"],
                             schema=src.schema)


def append_profiles(spark: SparkSession, tables_dir: str, cut: str = "2026-10-15T00:00:00Z") -> DataFrame:
    """A profile source holding rows before ``cut``, then the later rows appended; read back."""
    profiles = table(spark, tables_dir, "customer_profile")
    path = work_dir(spark, "append")
    ingest_append(profiles.where(F.col("datetime") < ts_lit(cut)), path, PROFILE_COLUMNS)
    later = profiles.where(~(F.col("datetime") < ts_lit(cut)) | F.col("datetime").isNull())
    ingest_append(later, path, PROFILE_COLUMNS)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def partitioned_pair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair history appended to a source partitioned by the UTC date of its event time."""
    path = work_dir(spark, "partitioned")
    ingest_partitioned(table(spark, tables_dir, "pair_trips"), path, "event_timestamp", "date", PAIR_COLUMNS)
    return spark.read.parquet(path).select(*PAIR_COLUMNS, "date")


def orders_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders appended into a catalog table partitioned by event day, read back."""
    name = unique_table_name("trip_spine")
    ingest_table(spark, table(spark, tables_dir, "trip_spine"), name, "event_timestamp",
                 location=work_dir(spark, "catalog"))
    return read_ingested_table(spark, name).select("order_id", "driver_id", "customer_id", "order_is_success",
                                                   "event_timestamp")


def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders saved as a source with times floored to milliseconds."""
    return stage_entities(table(spark, tables_dir, "trip_spine"), work_dir(spark, "staged"))


def exported_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders training set written to Parquet files and a catalog table, read back."""
    from featurelake.plans.retrieval import orders_training_set

    root = work_dir(spark, "export")
    name = unique_table_name("training_set")
    export_dataset(orders_training_set(spark, tables_dir), table=name, path=f"{root}/files")
    return spark.table(name)


def publish_driver_rows(spark: SparkSession, tables_dir: str, topic: str = "driver-stats-out") -> DataFrame:
    """Driver snapshot rows encoded as topic records and appended to a topic archive."""
    from featurelake.plans.serving import DRIVER_SNAPSHOT_COLUMNS, driver_snapshot

    records = topic_records(driver_snapshot(spark, tables_dir), topic, [("driver_id", "INT64")],
                            DRIVER_SNAPSHOT_COLUMNS)
    path = work_dir(spark, "published")
    publish(records, path=path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB dialect): what the written sources read back as ---------------------

SCAN_DRIVER_HISTORY_SQL = "SELECT driver_id, datetime, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats"
SCAN_PROFILE_TABLE_SQL = ("SELECT customer_id, datetime, created, current_balance, avg_passenger_count, "
                          "lifetime_trip_count FROM customer_profile")
PAIR_HISTORY_SQL = "SELECT customer_id, driver_id, event_timestamp, created_timestamp, trips, cancel_rate FROM pair_trips"
PARTITIONED_PAIR_HISTORY_SQL = (
    "SELECT customer_id, driver_id, event_timestamp, created_timestamp, trips, cancel_rate, "
    "CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date FROM pair_trips")
ORDERS_SQL = "SELECT order_id, driver_id, customer_id, order_is_success, event_timestamp FROM trip_spine"
STAGED_ORDERS_SQL = ("SELECT order_id, driver_id, customer_id, order_is_success, "
                     "make_timestamptz(epoch_us(event_timestamp) - (epoch_us(event_timestamp) % 1000)) AS event_timestamp "
                     "FROM trip_spine")
