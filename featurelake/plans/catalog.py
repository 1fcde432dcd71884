"""The project's view definitions, read from a folder of Parquet tables.

A folder holds the feature histories, the definitions table ``feature_registry`` and the
load log ``load_intervals``. ``feature_stream`` is an archive of raw topic messages, so the
view over it parses messages before renaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.model import FeatureService, Registry, Source, registry_from_table
from featurelake.session import read_table

# Tables that hold raw topic messages rather than feature rows.
MESSAGE_TABLES = frozenset({"feature_stream"})

# The bundle of projections served to driver-activity models.
DRIVER_ACTIVITY = FeatureService(
    "driver_activity",
    (("driver_hourly_stats", ("conv_rate", "acc_rate")), ("customer_driver_combined", ("trips",))),
)


def load_registry(spark: SparkSession, tables_dir: str) -> Registry:
    def source_for(table: str, event_ts: str, created_ts: str | None, mapping: tuple) -> Source:
        path = f"{tables_dir.rstrip('/')}/{table}.parquet"
        kind = "messages" if table in MESSAGE_TABLES else "parquet"
        return Source(kind=kind, path=path, event_timestamp_column=event_ts,
                      created_timestamp_column=created_ts, field_mapping=mapping)

    return registry_from_table(read_table(spark, tables_dir, "feature_registry"), source_for)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
