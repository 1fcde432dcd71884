"""Erasing customers from everything that is stored about them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.commits import delete_folder
from featurelake.functions.timestamps import ts_lit
from featurelake.operators.snapshot import SnapshotStore
from featurelake.plans.catalog import load_registry, table
from featurelake.plans.serving import view_snapshot_rows
from featurelake.session import work_dir

#: Histories with customers: their time column, and what the report calls their rows.
CUSTOMER_HISTORIES = {
    "customer_profile": ("datetime", "profile_rows"),
    "pair_trips": ("event_timestamp", "pair_rows"),
    "trip_spine": ("event_timestamp", "order_rows"),
}
#: Served views with customers, and the histories they are loaded from.
CUSTOMER_VIEWS = {"customer_daily_profile": "customer_profile", "customer_driver_combined": "pair_trips"}


def activity_by_key(histories: Mapping[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """Per key: ``last_seen``, the greatest time in all histories, and its number of rows in each.

    ``histories`` gives, by the name of the count, the rows and their time column. Rows without a
    key don't count. A key without any time has a null ``last_seen``.
    """
    parts = [rows.where(F.col(key).isNotNull()).select(key, F.col(ts).alias("seen"), F.lit(name).alias("history"))
             for name, (rows, ts) in histories.items()]
    counts = [F.count_if(F.col("history") == name).alias(name) for name in histories]
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.max("seen").alias("last_seen"), *counts)


def erased_inactive_customers(spark: SparkSession, tables_dir: str, cutoff: str = "2026-11-20T00:00:00Z",
                              root: str | None = None) -> DataFrame:
    """Store customers' histories and serving snapshots, then erase all customers not seen since
    ``cutoff`` from both. Returns whom, when they were last seen, and how many rows went.

    The histories are written anew without them, as inactive customers stand in most old files.
    Snapshots write only the buckets they are in. Earlier versions of both are deleted at the end,
    when everything new is in place; snapshots loaded later can't bring anybody back.
    """
    root = root or work_dir(spark, "erasure")
    for name in CUSTOMER_HISTORIES:
        table(spark, tables_dir, name).write.parquet(f"{root}/{name}/stored")
    registry, store = load_registry(spark, tables_dir), SnapshotStore(spark, f"{root}/snapshots")
    for name, source in CUSTOMER_VIEWS.items():
        view = registry.view(name)
        view = replace(view, source=replace(view.source, path=f"{root}/{source}/stored"))
        store.write(name, view_snapshot_rows(spark, view), view.join_keys)

    stored = {name: spark.read.parquet(f"{root}/{name}/stored") for name in CUSTOMER_HISTORIES}
    activity = activity_by_key({count: (stored[name], ts) for name, (ts, count) in CUSTOMER_HISTORIES.items()}, "customer_id")
    activity.where(F.col("last_seen") < ts_lit(cutoff)).write.parquet(f"{root}/erased")
    erased = spark.read.schema(activity.schema).parquet(f"{root}/erased")
    for name, rows in stored.items():
        rows.join(erased, "customer_id", "left_anti").select(*rows.columns).write.parquet(f"{root}/{name}/kept")
    for name in CUSTOMER_VIEWS:
        store.remove_keys(name, erased.select("customer_id"))
        store.delete_outdated(name)
    for name in stored:
        delete_folder(spark, f"{root}/{name}/stored")
    return erased


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

ERASED_INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, max(seen) AS last_seen, count(*) FILTER (history = 1) AS profile_rows,
    count(*) FILTER (history = 2) AS pair_rows, count(*) FILTER (history = 3) AS order_rows
FROM (SELECT customer_id, datetime AS seen, 1 AS history FROM customer_profile
    UNION ALL SELECT customer_id, event_timestamp, 2 FROM pair_trips
    UNION ALL SELECT customer_id, event_timestamp, 3 FROM trip_spine)
WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING max(seen) < TIMESTAMPTZ '2026-11-20 00:00:00+00'
"""
