"""Appending rows to batch sources, staging spines and exporting training sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.timestamps import floor_to_millis, utc_date
from featurelake.model import DefinitionError


def check_columns(df: DataFrame, expected: Sequence[str], exact: bool = True) -> None:
    """Reject input whose columns do not match the view's source columns."""
    missing = [c for c in expected if c not in df.columns]
    extra = [c for c in df.columns if c not in expected] if exact else []
    if missing or extra:
        raise DefinitionError(f"input columns do not match the source: missing {missing}, unexpected {extra}")


def ingest_append(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int | None = None) -> None:
    """Append rows to an unpartitioned Parquet source, without dedup.

    Rows already in the source stay as they are; repeated input rows are all kept.
    """
    check_columns(df, columns)
    writer = df.select(*columns).write.mode("append")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    writer.parquet(path)


def _cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by a partition column, for few files per folder.

    Adaptive execution splits a busy value over as many tasks as its size asks for.
    """
    return df.hint("rebalance", column)


def ingest_partitioned(df: DataFrame, path: str, event_ts: str, date_column: str = "date",
                       columns: Sequence[str] | None = None) -> None:
    """Append rows to a source partitioned by date, one folder per date value.

    When the input lacks ``date_column`` it is derived as the UTC date of ``event_ts``.
    """
    cols = list(columns) if columns else [c for c in df.columns if c != date_column]
    check_columns(df.drop(date_column) if date_column in df.columns else df, cols, exact=False)
    if date_column not in df.columns:
        df = df.withColumn(date_column, utc_date(F.col(event_ts)))
    out = _cluster_by(df.select(*cols, date_column), date_column)
    out.write.mode("append").partitionBy(date_column).parquet(path)


def ingest_table(spark: SparkSession, df: DataFrame, table: str, event_ts: str, location: str | None = None,
                 day_column: str = "event_day") -> None:
    """Append rows to a catalog table partitioned by the UTC day of ``event_ts``.

    The table is created (partitioned) on first use; later calls append. The day column is
    part of the table and is dropped again by :func:`read_ingested_table`.
    """
    staged = df.withColumn(day_column, utc_date(F.col(event_ts)))
    writer = _cluster_by(staged, day_column).write.mode("append").partitionBy(day_column).format("parquet")
    if location and not spark.catalog.tableExists(table):
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def read_ingested_table(spark: SparkSession, table: str, day_column: str = "event_day") -> DataFrame:
    return spark.table(table).drop(day_column)


def stage_entities(df: DataFrame, path: str, ts: str = "event_timestamp") -> DataFrame:
    """Save a spine with its time floored to whole milliseconds and return the saved rows."""
    staged = df.withColumn(ts, floor_to_millis(F.col(ts)))
    staged.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_dataset(df: DataFrame, *, table: str | None = None, path: str | None = None, file_format: str = "parquet",
                   table_location: str | None = None) -> None:
    """Write a training set to a catalog table and/or to files for handover.

    With both targets the data is computed and written once: the files are written, then the
    table is registered over those same files.
    """
    if table is None and path is None:
        raise DefinitionError("give a table, a path or both")
    if path is not None:
        df.write.format(file_format).save(path)
    if table is not None:
        spark = df.sparkSession
        if path is not None and table_location is None:
            spark.catalog.createTable(table, path=path, source=file_format)
        else:
            w = df.write.format("parquet")
            if table_location:
                w = w.option("path", table_location)
            w.saveAsTable(table)
