"""Inferring an undeclared view from its table schema, and checking declared ones against theirs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurelake.model import VALUE_TYPES, DefinitionError, Feature, FeatureView, Registry, value_type_of

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


@dataclass(frozen=True)
class InferredView:
    join_keys: tuple[str, ...]
    key_types: tuple[str, ...]
    event_timestamp_column: str
    created_timestamp_column: str | None
    features: tuple[Feature, ...]


def infer_view(schema: T.StructType, join_keys: Sequence[str], created_ts: str | None = None,
               event_ts: str | None = None) -> InferredView:
    """Fill in an undeclared view from a schema (after any renaming).

    The event time is the sole timestamp column other than the created time; features are
    the remaining columns not starting with ``__``. An ambiguous or missing event time, a
    missing key or a feature of a type without a value type fails.
    """
    types = {f.name: f.dataType for f in schema.fields}
    missing = [k for k in join_keys if k not in types]
    if missing:
        raise DefinitionError(f"join key(s) {missing} not in the table")
    if event_ts is None:
        candidates = [n for n, t in types.items() if isinstance(t, _TIME_TYPES) and n != created_ts and n not in join_keys]
        if len(candidates) != 1:
            raise DefinitionError(
                f"cannot infer the event time column: {len(candidates)} candidates {candidates}; declare it"
            )
        event_ts = candidates[0]
    skip = set(join_keys) | {event_ts} | ({created_ts} if created_ts else set())
    features = []
    for name, t in types.items():
        if name in skip or name.startswith("__"):
            continue
        vt = value_type_of(t)
        if vt is None:
            raise DefinitionError(f"column {name!r} of type {t.simpleString()} has no feature value type")
        features.append(Feature(name, vt))
    key_types = tuple(value_type_of(types[k]) or types[k].simpleString() for k in join_keys)
    return InferredView(tuple(join_keys), key_types, event_ts, created_ts, tuple(features))


class ViewColumn(NamedTuple):
    """A column that a view needs, and whether its source provides it as declared."""

    view_name: str
    role: str
    column_name: str
    declared_type: str | None
    source_type: str | None
    status: str


def _type_name(dtype: T.DataType) -> str:
    return "TIMESTAMP" if isinstance(dtype, _TIME_TYPES) else value_type_of(dtype) or dtype.simpleString()


def source_columns(spark: SparkSession, view: FeatureView) -> dict[str, str]:
    """Types of the view's source columns, by their names after renaming. Empty if there is no such source."""
    try:
        schema = view.source.columns(spark)
    except AnalysisException:
        return {}
    renames = dict(view.source.field_mapping)
    return {renames.get(f.name, f.name): _type_name(f.dataType) for f in schema}


def view_columns(registry: Registry, sources: Mapping[str, Mapping[str, str]]) -> list[ViewColumn]:
    """Every column that the registered views need, compared with their sources' column types.

    The first status that applies: ``MISSING``; ``CONFLICT``, for a join key that another view's
    source has in another type; ``MISMATCH``, for a time or feature of another type than
    declared; ``OK``.
    """
    key_types: dict[str, set[str]] = {}
    for view in registry.views.values():
        for key in view.join_keys:
            key_types.setdefault(key, set()).update([sources[view.name][key]] if key in sources[view.name] else [])
    found = []
    for view in registry.views.values():
        needed = [("key", k, None) for k in view.join_keys] + [("event_timestamp", view.event_ts, "TIMESTAMP")]
        needed += [("created_timestamp", view.created_ts, "TIMESTAMP")] if view.created_ts else []
        needed += [("feature", f.name, f.value_type) for f in view.features]
        for role, column, declared in needed:
            actual = sources[view.name].get(column)
            stored = _type_name(VALUE_TYPES[declared]) if declared in VALUE_TYPES else declared
            status = (
                "MISSING" if actual is None
                else "CONFLICT" if role == "key" and len(key_types[column]) > 1
                else "MISMATCH" if role != "key" and stored != actual
                else "OK"
            )
            found.append(ViewColumn(view.name, role, column, declared, actual, status))
    return found


def require_agreeing_keys(spark: SparkSession, registry: Registry, views: Iterable[FeatureView]) -> None:
    """Fail if a join key of these views has different types in the sources of registered views.

    Joined rows would then be compared after a cast, or not at all. Only views that share a key
    with the given ones are opened.
    """
    keys = {k for v in views for k in v.join_keys}
    sharing = {n: v for n, v in registry.views.items() if keys & set(v.join_keys)}
    if len(sharing) < 2:
        return
    with ThreadPoolExecutor(max_workers=8) as pool:  # mostly waiting for storage
        sources = dict(zip(sharing, pool.map(lambda v: source_columns(spark, v), sharing.values())))
    bad = [c for c in view_columns(Registry(sharing), sources) if c.status == "CONFLICT" and c.column_name in keys]
    if bad:
        raise DefinitionError("join key types differ: " + ", ".join(f"{c.column_name} is {c.source_type} in {c.view_name}" for c in bad))


def describe_inferred(df: DataFrame, view: InferredView) -> DataFrame:
    """One row per column: ``column_name``, ``role`` and ``value_type``."""
    rows = [(k, "key", t) for k, t in zip(view.join_keys, view.key_types)]
    rows.append((view.event_timestamp_column, "event_timestamp", None))
    if view.created_timestamp_column:
        rows.append((view.created_timestamp_column, "created_timestamp", None))
    rows += [(f.name, "feature", f.value_type) for f in view.features]
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, value_type string")
