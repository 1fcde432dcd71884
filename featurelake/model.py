"""Definitions: entities, features, sources, feature views, services and the registry.

Definitions are small driver-side objects; feature rows never pass through them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The value types a feature may declare, and the Spark type each one becomes.
VALUE_TYPES: dict[str, T.DataType] = {
    "BYTES": T.BinaryType(),
    "STRING": T.StringType(),
    "INT32": T.IntegerType(),
    "INT64": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "BOOL": T.BooleanType(),
    "UNIX_TIMESTAMP": T.LongType(),
}
for _scalar in list(VALUE_TYPES):
    VALUE_TYPES[f"{_scalar}_LIST"] = T.ArrayType(VALUE_TYPES[_scalar])

# What is parsed from topic messages.
MESSAGE_COLUMNS = T.StructType([
    T.StructField("driver_id", T.LongType()), T.StructField("event_ts", T.TimestampType()), T.StructField("created_ts", T.TimestampType()),
    T.StructField("conv", T.FloatType()), T.StructField("acc", T.FloatType()), T.StructField("trips_avg", T.IntegerType()),
])

# Protobuf Value field numbers of the scalar types (used by the serving layouts).
VALUE_TYPE_CODES: dict[str, int] = {
    "BYTES": 1, "STRING": 2, "INT32": 3, "INT64": 4, "DOUBLE": 5, "FLOAT": 6, "BOOL": 7, "UNIX_TIMESTAMP": 8,
}


def value_type_of(dtype: T.DataType) -> str | None:
    """The value type inferred from a Spark column type, or None when none fits."""
    if isinstance(dtype, T.ArrayType):
        inner = value_type_of(dtype.elementType)
        return None if inner is None or inner.endswith("_LIST") else f"{inner}_LIST"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return "INT32"
    if isinstance(dtype, T.LongType):
        return "INT64"
    if isinstance(dtype, T.FloatType):
        return "FLOAT"
    if isinstance(dtype, (T.DoubleType, T.DecimalType)):
        return "DOUBLE"
    if isinstance(dtype, T.StringType):
        return "STRING"
    if isinstance(dtype, T.BinaryType):
        return "BYTES"
    if isinstance(dtype, T.BooleanType):
        return "BOOL"
    return None


class DefinitionError(ValueError):
    """A definition or a request does not fit the registered views."""


@dataclass(frozen=True)
class Feature:
    name: str
    value_type: str

    @property
    def spark_type(self) -> T.DataType:
        return VALUE_TYPES[self.value_type]


@dataclass(frozen=True)
class Source:
    """Where a view's history lives.

    ``kind`` is ``parquet`` (files at ``path``), ``table`` (a catalog table), ``query``
    (SQL text) or ``messages`` (an archive of raw topic messages that are parsed first).
    ``field_mapping`` renames source columns to view names. ``date_partition_column`` names a
    partition column with the UTC date of the event time; ranged reads then skip other dates.
    ``schema`` declares the stored columns of Parquet files, so that none is opened to infer them.
    """

    kind: str
    event_timestamp_column: str
    created_timestamp_column: str | None = None
    path: str | None = None
    table: str | None = None
    query: str | None = None
    field_mapping: tuple[tuple[str, str], ...] = ()
    date_partition_column: str | None = None
    schema: T.StructType | None = None

    def load(self, spark: SparkSession, first: datetime | None = None, last: datetime | None = None) -> DataFrame:
        """The source rows as stored, before renaming.

        With a date partition column, only dates from ``first`` to ``last`` (UTC) are read.
        """
        rows = self._stored(spark)
        if self.date_partition_column:
            if first is not None:
                rows = rows.where(F.col(self.date_partition_column) >= F.lit(first.date()))
            if last is not None:
                rows = rows.where(F.col(self.date_partition_column) <= F.lit(last.date()))
        return rows

    def columns(self, spark: SparkSession) -> T.StructType:
        """The columns of the source rows, before renaming; messages needn't be read for that."""
        return MESSAGE_COLUMNS if self.kind == "messages" else self.schema or self._stored(spark).schema

    def _stored(self, spark: SparkSession) -> DataFrame:
        if self.kind == "parquet":
            return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(self.path)
        if self.kind == "table":
            return spark.table(self.table)
        if self.kind == "query":
            return spark.sql(self.query)
        if self.kind == "messages":
            from featurelake.streaming.messages import parse_messages

            return parse_messages(spark.read.parquet(self.path)).where("valid").select(*MESSAGE_COLUMNS.names)
        raise DefinitionError(f"unknown source kind {self.kind!r}")


@dataclass(frozen=True)
class FeatureView:
    name: str
    join_keys: tuple[str, ...]
    features: tuple[Feature, ...]
    source: Source
    ttl_seconds: int | None = None
    entities: tuple[str, ...] = ()
    online: bool = True
    definition_hash: str = ""

    @property
    def ttl(self) -> int | None:
        """TTL in whole seconds; zero and None both mean no limit."""
        return int(self.ttl_seconds) if self.ttl_seconds else None

    @property
    def event_ts(self) -> str:
        return self.source.event_timestamp_column

    @property
    def created_ts(self) -> str | None:
        return self.source.created_timestamp_column

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise DefinitionError(f"feature {name!r} is not part of view {self.name!r}")

    def frame(self, spark: SparkSession, features: Iterable[str] | None = None, first: datetime | None = None,
              last: datetime | None = None) -> DataFrame:
        """The view's history with view column names: keys, event time, created time, features.

        Only the requested features must exist in the source; a declared but absent feature
        that is not requested is not an error. Without ``features``, every declared feature the
        source holds is returned. ``first`` and ``last`` (UTC, both inclusive) bound the event
        time; the bounds reach the scan, and rows without an event time then drop.
        """
        from featurelake.operators.latest import time_range_filter
        from featurelake.operators.mapping import apply_field_mapping

        df = apply_field_mapping(self.source.load(spark, first, last), dict(self.source.field_mapping))
        if features is None:
            wanted = [f.name for f in self.features if f.name in df.columns]
        else:
            wanted = list(features)
            for name in wanted:
                self.feature(name)
        cols = list(self.join_keys) + [self.event_ts] + ([self.created_ts] if self.created_ts else []) + wanted
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise DefinitionError(f"view {self.name!r}: source lacks column(s) {missing}")
        if first is not None or last is not None:
            df = time_range_filter(df, self.event_ts, first, last, end_inclusive=True)
        return df.select(*cols)


@dataclass(frozen=True)
class FeatureService:
    """A named bundle of view projections."""

    name: str
    projections: tuple[tuple[str, tuple[str, ...]], ...]

    def references(self) -> list[str]:
        return [f"{view}:{feat}" for view, feats in self.projections for feat in feats]


@dataclass
class Registry:
    views: dict[str, FeatureView] = field(default_factory=dict)

    def view(self, name: str) -> FeatureView:
        if name not in self.views:
            raise DefinitionError(f"unknown feature view {name!r}")
        return self.views[name]

    def entity_keys(self) -> dict[str, str]:
        """The join key of every entity that views name. An entity with two keys is an error."""
        found: dict[str, str] = {}
        for view in self.views.values():
            for entity, key in zip(view.entities, view.join_keys):
                if found.setdefault(entity, key) != key:
                    raise DefinitionError(f"entity {entity!r} has the join keys {found[entity]!r} and {key!r}")
        return found

    def online_views(self) -> list[FeatureView]:
        return [v for v in self.views.values() if v.online]


def registry_from_table(df: DataFrame, source_for: Callable[[str, str, str | None, tuple], Source]) -> Registry:
    """Build a registry from a table of view definitions (one row per view).

    The table holds definitions, not data, and has one row per view, so it is collected.
    ``source_for(source_table, event_ts, created_ts, field_mapping)`` turns a source name
    into a :class:`Source`.
    """
    rows = df.collect()
    registry = Registry()
    for r in rows:
        mapping = tuple((m["source"], m["target"]) for m in (r["field_mapping"] or []))
        src = source_for(r["source_table"], r["event_timestamp_column"], r["created_timestamp_column"], mapping)
        registry.views[r["view_name"]] = FeatureView(
            name=r["view_name"],
            join_keys=tuple(r["join_keys"]),
            features=tuple(Feature(f["name"], f["value_type"]) for f in r["features"]),
            source=src,
            ttl_seconds=r["ttl_seconds"],
            entities=tuple(r["entities"]),
            online=bool(r["online"]),
            definition_hash=r["definition_hash"],
        )
    return registry
