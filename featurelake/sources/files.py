"""File, catalog, query and JDBC sources of feature history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurelake.model import DefinitionError, FeatureView

_READERS = {".csv": "csv", ".json": "json", ".jsonl": "json", ".parquet": "parquet", ".pq": "parquet"}


def scan_parquet(spark: SparkSession, path: str, declared: Sequence[str]) -> DataFrame:
    """Every row of Parquet files as stored; a declared column missing from the files fails.

    Only the declared columns are read, so the scan prunes the rest.
    """
    df = spark.read.parquet(path)
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise DefinitionError(f"{path}: declared column(s) {missing} not in the files")
    return df.select(*declared)


def scan_view(spark: SparkSession, view: FeatureView, features: Sequence[str] | None = None) -> DataFrame:
    """A view's history with its declared columns, renamed to view names."""
    return view.frame(spark, features)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table; a missing table fails with the table name."""
    if not spark.catalog.tableExists(table):
        raise DefinitionError(f"table {table!r} does not exist")
    return spark.table(table)


def scan_query(spark: SparkSession, query: str) -> DataFrame:
    """The result of SQL text over registered tables and views."""
    return spark.sql(query)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Feature history from a relational database table or query.

    With a numeric ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries instead of one connection reading everything.
    """
    if (table is None) == (query is None):
        raise DefinitionError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise DefinitionError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        if query is not None:
            reader = reader.option("dbtable", f"({query}) AS q")
        else:
            reader = reader.option("dbtable", table)
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    elif query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()


def read_ingest_input(spark: SparkSession, path: str, required: Sequence[str],
                      schema: T.StructType | None = None) -> DataFrame:
    """Rows to ingest from CSV (with header), JSON lines or Parquet, chosen by extension.

    The path is opened as given. Required columns are checked before anything is ingested;
    the first missing one is named. With ``schema``, columns are cast to its types
    (CSV text times are read as ISO-8601 instants), and a value that its type can't hold fails
    the read, naming the column. JSON writers leave out nulls, so a declared column that no
    JSON row has is null.
    """
    lower = path.lower().rstrip("/")
    fmt = next((f for ext, f in _READERS.items() if lower.endswith(ext)), None)
    if fmt is None:
        raise DefinitionError(f"{path}: unknown file type; use .csv, .json or .parquet")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.format(fmt).load(path)
    declared = schema.fieldNames() if schema is not None and fmt == "json" else []
    for c in required:
        if c not in df.columns and c not in declared:
            raise DefinitionError(f"{path}: required column {c!r} is missing")
    if schema is not None:
        from pyspark.sql import functions as F

        from featurelake.functions.timestamps import parse_time_text

        cols = []
        for f in schema.fields:
            if f.name not in df.columns:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            src = df.schema[f.name].dataType
            c = given = F.col(f.name)
            if isinstance(f.dataType, T.TimestampType) and isinstance(src, T.StringType):
                c = F.coalesce(parse_time_text(c), c.try_cast(T.TimestampType()))
            elif src != f.dataType:
                c = c.try_cast(f.dataType)
            if c is not given:
                problem = F.concat(F.lit(f"{path}: column {f.name!r} has no {f.dataType.simpleString()} in "), given.cast("string"))
                c = F.when(given.isNotNull() & c.isNull(), F.raise_error(problem).cast(f.dataType)).otherwise(c)
            cols.append(c.alias(f.name))
        df = df.select(*cols)
    return df
