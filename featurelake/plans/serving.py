"""Materialization into serving snapshots, bulk lookups and serving layouts.

Materialization reduces each view's history in a range to its newest row per key, merges
that into the view's snapshot and then appends ``(view, definition_hash, start, end)`` to
the load log. Repeating a range is idempotent, so a crash between the data write and the
log append is safe. Lookups are left joins of request tables to snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.timestamps import from_micros, ts_lit, utc
from featurelake.functions.types import parse_integer_key
from featurelake.model import DefinitionError, FeatureService, FeatureView, Registry, value_type_of
from featurelake.operators.coverage import missed_rows, served_rows
from featurelake.operators.inference import ViewColumn, require_agreeing_keys, source_columns, view_columns
from featurelake.operators.latest import latest_per_key
from featurelake.operators.layouts import (
    export_documents, export_entity_hash, export_long, import_serving_dump,
)
from featurelake.operators.lookup import NOT_FOUND, NULL_VALUE, OUTSIDE_MAX_AGE, feature_vector, lookup
from featurelake.operators.mapping import group_by_view, resolve_references
from featurelake.operators.pit import point_in_time_join
from featurelake.operators.snapshot import SnapshotStore, differences, expired
from featurelake.plans.catalog import DRIVER_ACTIVITY, load_registry, table
from featurelake.session import work_dir
from featurelake.sources.ingest import ingest_partitioned

LOG_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("definition_hash", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])
SNAPSHOT_TIME_COLUMNS = ["event_ts", "created_ts"]
DRIVER_FEATURES = ["conv_rate", "acc_rate", "avg_daily_trips"]
DRIVER_SNAPSHOT_COLUMNS = ["driver_id", "event_ts", "created_ts"] + DRIVER_FEATURES


def view_snapshot_rows(spark: SparkSession, view: FeatureView, start=None, end=None) -> DataFrame:
    """Newest row per key of a view in ``[start, end)``: keys, event_ts, created_ts, features."""
    first = utc(start) if start is not None else None
    last = utc(end) - timedelta(microseconds=1) if end is not None else None
    hist = view.frame(spark, None, first, last)
    feats = [f.name for f in view.features if f.name in hist.columns]
    latest = latest_per_key(hist, view.join_keys, view.event_ts, view.created_ts, start, end)
    return latest.select(
        *view.join_keys, F.col(view.event_ts).alias("event_ts"),
        (F.col(view.created_ts) if view.created_ts else F.lit(None).cast("timestamp")).alias("created_ts"),
        *feats,
    )


def driver_snapshot(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Newest driver statistics row per driver (optionally within a range)."""
    latest = latest_per_key(table(spark, tables_dir, "driver_stats"), ["driver_id"], "datetime", "created", start, end)
    return latest.select("driver_id", F.col("datetime").alias("event_ts"), F.col("created").alias("created_ts"),
                         *DRIVER_FEATURES)


class LoadLog:
    """Append-only log of finished loads in a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def append(self, rows: DataFrame | list[tuple]) -> None:
        df = rows if isinstance(rows, DataFrame) else self.spark.createDataFrame(rows, LOG_SCHEMA)
        df.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path)

    def resume_points(self) -> dict[tuple[str, str], datetime]:
        """Greatest recorded end per ``(view, definition_hash)``; one row per view reaches the driver."""
        rows = self.read().groupBy("view_name", "definition_hash").agg(F.unix_micros(F.max("end_ts")).alias("end")).collect()
        return {(r["view_name"], r["definition_hash"]): from_micros(r["end"]) for r in rows}


def materialize(spark: SparkSession, registry: Registry, store: SnapshotStore, log: LoadLog,
                start: str | datetime, end: str | datetime, views: Sequence[str] | None = None,
                now: datetime | None = None) -> list[tuple]:
    """Load each view's newest rows in ``[start, end)`` into its snapshot and log the interval.

    Without ``views`` every online view loads; a view with ``online=False`` loads only when
    named. ``start > end`` fails before anything is written. Returns the log rows appended.
    """
    start, end = utc(start), utc(end)
    if start > end:
        raise DefinitionError(f"start {start.isoformat()} is after end {end.isoformat()}")
    chosen = [registry.view(v) for v in views] if views else registry.online_views()
    require_agreeing_keys(spark, registry, chosen)
    return _load_views(spark, store, log, [(v, start) for v in chosen], end, now)


def _load_views(spark: SparkSession, store: SnapshotStore, log: LoadLog, plan: list[tuple[FeatureView, datetime]],
                end: datetime, now: datetime | None) -> list[tuple]:
    """Load several views' ranges concurrently (independent Spark jobs), then log them.

    The log rows are appended once, after every data write: a crash in between leaves views
    loaded but unlogged, and rerunning loads the same ranges again with the same result.
    """
    recorded = now or datetime.now(timezone.utc)

    def load(item):
        view, start = item
        store.upsert(view.name, view_snapshot_rows(spark, view, start, end), view.join_keys)
        return (view.name, view.definition_hash, start, end, recorded)

    if len(plan) == 1:
        rows = [load(plan[0])]
    else:
        with ThreadPoolExecutor(max_workers=min(len(plan), 4)) as pool:
            rows = list(pool.map(load, plan))
    if rows:
        log.append(rows)
    return rows


def materialize_incremental(spark: SparkSession, registry: Registry, store: SnapshotStore, log: LoadLog,
                            end: str | datetime, now: str | datetime | None = None,
                            views: Sequence[str] | None = None) -> list[tuple]:
    """Resume every online view from the greatest end logged under its current definition.

    A view with no log starts at ``now - ttl``; with neither a log nor a TTL it fails. Rows
    logged under an older definition hash do not count.
    """
    end = utc(end)
    now = utc(now) if now is not None else datetime.now(timezone.utc)
    chosen = [registry.view(v) for v in views] if views else registry.online_views()
    require_agreeing_keys(spark, registry, chosen)
    points = log.resume_points()
    plan = []
    for view in chosen:
        start = points.get((view.name, view.definition_hash))
        if start is None:
            if not view.ttl:
                raise DefinitionError(f"view {view.name!r} has no load history and no TTL to start from")
            start = now - timedelta(seconds=view.ttl)
        plan.append((view, start))
    for view, start in plan:
        if start > end:
            raise DefinitionError(f"view {view.name!r}: start {start.isoformat()} is after end {end.isoformat()}")
    return _load_views(spark, store, log, plan, end, now)


# --- jobs over a folder of tables ------------------------------------------------------

def october_latest_driver_stats(spark: SparkSession, tables_dir: str, start: str = "2026-10-01T00:00:00Z",
                                end: str = "2026-11-01T00:00:00Z") -> DataFrame:
    """Each driver's newest statistics row within ``[start, end)``."""
    return driver_snapshot(spark, tables_dir, start, end)


def materialize_driver_stats(spark: SparkSession, tables_dir: str, start: str = "2026-09-01T00:00:00Z",
                             end: str = "2026-12-01T00:00:00Z", root: str | None = None) -> DataFrame:
    """Load the driver view's newest rows of a range into an empty snapshot; return the snapshot."""
    root = root or work_dir(spark, "materialize")
    store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/load_log")
    registry = load_registry(spark, tables_dir)
    materialize(spark, registry, store, log, start, end, ["driver_hourly_stats"])
    return store.read("driver_hourly_stats").select(*DRIVER_SNAPSHOT_COLUMNS)


def materialize_partitioned_pairs(spark: SparkSession, tables_dir: str, start: str = "2026-10-10T06:00:00Z",
                                  end: str = "2026-11-20T18:00:00Z", root: str | None = None) -> DataFrame:
    """Load a range of the customer-and-driver view from a source partitioned by date.

    The history is stored by the UTC date of its event time; the load reads only the dates that
    the range touches, logs its interval and returns the snapshot.
    """
    root = root or work_dir(spark, "partitioned-load")
    pairs, name = table(spark, tables_dir, "pair_trips"), "customer_driver_combined"
    view = load_registry(spark, tables_dir).view(name)
    ingest_partitioned(pairs, f"{root}/source", view.event_ts, "date")
    stored = T.StructType([*pairs.schema.fields, T.StructField("date", T.DateType())])
    source = replace(view.source, path=f"{root}/source", date_partition_column="date", schema=stored)
    store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/load_log")
    materialize(spark, Registry({name: replace(view, source=source)}), store, log, start, end, [name])
    return store.read(name).select(*view.join_keys, "event_ts", "created_ts", "trips", "cancel_rate")


def materialize_all_incremental(spark: SparkSession, tables_dir: str, end: str = "2026-12-01T00:00:00Z",
                                now: str = "2026-12-01T00:00:00Z", root: str | None = None) -> DataFrame:
    """Resume every online view from the recorded load log up to ``end``; return the new log rows."""
    root = root or work_dir(spark, "incremental")
    store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/load_log")
    if log.read().limit(1).count() == 0:
        log.append(table(spark, tables_dir, "load_intervals"))
    rows = materialize_incremental(spark, load_registry(spark, tables_dir), store, log, end, now)
    out = spark.createDataFrame(rows, LOG_SCHEMA)
    return out.select("view_name", "definition_hash", "start_ts", "end_ts")


def upsert_driver_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge mid-October latest rows into a November snapshot; batch rows win even when older."""
    store = SnapshotStore(spark, root or work_dir(spark, "upsert"))
    store.write("driver_hourly_stats", driver_snapshot(spark, tables_dir, "2026-11-01T00:00:00Z", "2026-12-01T00:00:00Z"), ["driver_id"])
    batch = driver_snapshot(spark, tables_dir, "2026-10-15T00:00:00Z", "2026-10-16T00:00:00Z")
    return store.upsert("driver_hourly_stats", batch, ["driver_id"]).select(*DRIVER_SNAPSHOT_COLUMNS)


def expire_driver_snapshot(spark: SparkSession, tables_dir: str, as_of: str = "2026-11-30T12:00:00Z",
                           max_age_seconds: int = 7200, root: str | None = None) -> DataFrame:
    """Remove from the stored driver snapshot the rows older than the maximum age at ``as_of``."""
    store = SnapshotStore(spark, root or work_dir(spark, "expire"))
    store.write("driver_hourly_stats", driver_snapshot(spark, tables_dir), ["driver_id"])
    return store.remove("driver_hourly_stats", expired(as_of, max_age_seconds)).select(*DRIVER_SNAPSHOT_COLUMNS)


def view_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-01T00:00:00Z",
                   views: Sequence[str] = ("driver_hourly_stats", "customer_daily_profile", "customer_driver_combined")) -> DataFrame:
    """Per view: distinct keys, newest event time and keys whose newest row is older than the TTL."""
    registry = load_registry(spark, tables_dir)
    parts = []
    for name in views:
        v = registry.view(name)
        hist = v.frame(spark, []).where(F.col(v.event_ts).isNotNull())
        per_key = hist.groupBy(*v.join_keys).agg(F.max(v.event_ts).alias("__newest"))
        bound = F.unix_micros(ts_lit(as_of)) - F.lit((v.ttl or 0) * 1_000_000)
        stale = (F.unix_micros("__newest") < bound) if v.ttl else F.lit(False)
        parts.append(per_key.agg(F.lit(name).alias("view_name"), F.count("*").alias("keys"),
                                 F.max("__newest").alias("newest_event"), F.count_if(stale).alias("stale_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _own_loads(log: DataFrame, view: FeatureView) -> DataFrame:
    """The log rows of a view under its current definition."""
    return log.where((F.col("view_name") == view.name) & (F.col("definition_hash") == view.definition_hash))


def driver_rows_missed_by_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver statistics rows inside a logged load interval but written after every load that
    covered them, so incremental loads never picked them up."""
    view = load_registry(spark, tables_dir).view("driver_hourly_stats")
    log = _own_loads(table(spark, tables_dir, "load_intervals"), view)
    return missed_rows(table(spark, tables_dir, "driver_stats"), "datetime", "created", log)


def repair_view(spark: SparkSession, registry: Registry, store: SnapshotStore, log: LoadLog, view_name: str,
                now: datetime | None = None) -> DataFrame:
    """Load a view's whole logged range again, so that rows written after their load are served.

    Works out from the log what the snapshot serves, replaces it with the newest rows and logs
    the load. Returns the keys that were served an outdated row or none: keys,
    served_event_ts, served_created_ts (null: none), event_ts and created_ts.
    """
    view = registry.view(view_name)
    loads = _own_loads(log.read(), view)
    bounds = loads.agg(F.unix_micros(F.min("start_ts")), F.unix_micros(F.max("end_ts"))).first()
    if bounds[0] is None:
        raise DefinitionError(f"view {view_name!r} has no logged load to repair")
    start, end = map(from_micros, bounds)
    history = view.frame(spark, [], start, end)
    if not view.created_ts:
        raise DefinitionError(f"view {view_name!r} doesn't tell when rows were written")
    served = served_rows(history, view.join_keys, view.event_ts, view.created_ts, loads).select(
        *view.join_keys, F.col(view.event_ts).alias("served_event_ts"), F.col(view.created_ts).alias("served_created_ts"))
    kept = work_dir(spark, "served-before-repair")
    served.write.parquet(kept)  # the load below adds to the log that this is derived from
    materialize(spark, registry, store, log, start, end, [view_name], now)
    both = store.read(view_name).join(spark.read.schema(served.schema).parquet(kept), list(view.join_keys), "left")
    same = F.struct("event_ts", "created_ts").eqNullSafe(F.struct("served_event_ts", "served_created_ts"))
    return both.where(F.col("served_event_ts").isNull() | ~same).select(*served.columns, "event_ts", "created_ts")


def repair_driver_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reload the driver snapshot over all that the load log covers; report drivers that were
    served an outdated row or none."""
    root = root or work_dir(spark, "repair")
    store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/load_log")
    log.append(table(spark, tables_dir, "load_intervals"))
    return repair_view(spark, load_registry(spark, tables_dir), store, log, "driver_hourly_stats")


def incremental_loads_equal_full_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                                      ends: Sequence[str] = ("2026-10-01T00:00:00Z", "2026-11-01T00:00:00Z", "2026-12-01T00:00:00Z"),
                                      start: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """Load three views once over a range, and again step by step, each step from where the log
    ends; compare the two snapshots of each view key by key."""
    root = root or work_dir(spark, "load-comparison")
    views = ["driver_hourly_stats", "customer_daily_profile", "customer_driver_combined"]
    registry = load_registry(spark, tables_dir)
    full, steps = (SnapshotStore(spark, f"{root}/{n}/snapshots") for n in ("full", "steps"))
    materialize(spark, registry, full, LoadLog(spark, f"{root}/full/load_log"), start, ends[-1], views)
    log = LoadLog(spark, f"{root}/steps/load_log")
    materialize(spark, registry, steps, log, start, ends[0], views)
    for end in ends[1:]:
        materialize_incremental(spark, registry, steps, log, end, views=views)
    parts = []
    for name in views:
        keys = registry.view(name).join_keys
        compared = differences(steps.read(name), full.read(name), keys)
        entity = F.concat_ws(",", *[F.col(k).cast("string") for k in sorted(keys)])
        parts.append(compared.select(F.lit(name).alias("view_name"), entity.alias("entity_key"), "event_ts", "created_ts", "same"))
    return reduce(DataFrame.unionByName, parts)


def checked_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column that the declared views need, and whether their sources provide it."""
    registry = load_registry(spark, tables_dir)
    found = view_columns(registry, {n: source_columns(spark, v) for n, v in registry.views.items()})
    return spark.createDataFrame(found, ", ".join(f"{c} string" for c in ViewColumn._fields))


def driver_snapshot_agreement(spark: SparkSession, tables_dir: str, start: str = "2026-09-01T00:00:00Z",
                              end: str = "2026-12-01T00:00:00Z") -> DataFrame:
    """Online (materialized) against offline (as-of at the end of the range) conv_rate per driver."""
    online = materialize_driver_stats(spark, tables_dir, start, end)
    t = utc(end) - timedelta(microseconds=1)
    spine = online.select("driver_id", F.lit(t).alias("as_of"))
    offline = point_in_time_join(spine, table(spark, tables_dir, "driver_stats"), join_keys=["driver_id"],
                                 feature_ts="datetime", created_ts="created", feature_columns=["conv_rate"],
                                 spine_ts="as_of", output_names={"conv_rate": "offline_conv_rate"})
    both = online.select("driver_id", F.col("conv_rate").alias("online_conv_rate")).join(offline, "driver_id")
    agree = F.col("online_conv_rate").eqNullSafe(F.col("offline_conv_rate")) | (
        F.isnan("online_conv_rate") & F.isnan("offline_conv_rate"))
    return both.select("driver_id", "online_conv_rate", "offline_conv_rate", F.coalesce(agree, F.lit(False)).alias("agree"))


def latest_trips_from_query(spark: SparkSession, tables_dir: str,
                            query: str = "SELECT driver_id, event_timestamp, created_timestamp, trips "
                                         "FROM pair_trips WHERE trips IS NOT NULL") -> DataFrame:
    """A SQL query as a view source, reduced to its newest row per driver."""
    table(spark, tables_dir, "pair_trips").createOrReplaceTempView("pair_trips")
    src = spark.sql(query)
    return latest_per_key(src, ["driver_id"], "event_timestamp", "created_timestamp").select(
        "driver_id", "event_timestamp", "created_timestamp", "trips")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "lookup_requests")


def lookup_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its driver's latest stored statistics."""
    out = lookup(_requests(spark, tables_dir), driver_snapshot(spark, tables_dir), join_keys=["driver_id"],
                 features=DRIVER_FEATURES)
    return out.select("request_id", "driver_id", *DRIVER_FEATURES)


def lookup_online_features(spark: SparkSession, requests: DataFrame, registry: Registry,
                           snapshots: dict[str, DataFrame], refs: Sequence[str] | FeatureService,
                           full_feature_names: bool = False, entities: Sequence[str] = (),
                           statuses: bool = False) -> DataFrame:
    """Look up several views, each on its own keys among the request columns.

    ``refs`` are feature references or a service. ``entities`` lists request columns that are
    named after an entity instead of its join key; they are returned under the key's name.
    With ``statuses``, each feature has a column that tells whether its key was found. Unknown
    entities, views or features fail before any job runs; repeated requests stay.
    """
    if isinstance(refs, FeatureService):
        refs = refs.references()
    resolved = resolve_references(registry, refs, full_feature_names)
    out = requests.withColumnsRenamed(_keys_of_entities(registry, entities)) if entities else requests
    if len(set(out.columns)) < len(out.columns):
        raise DefinitionError(f"requests name an entity twice: {out.columns}")
    keys = out.columns
    for view, group in group_by_view(resolved):
        missing = [k for k in view.join_keys if k not in keys]
        if missing:
            raise DefinitionError(f"requests lack join key(s) {missing} of view {view.name!r}")
        out = lookup(out, snapshots[view.name], join_keys=view.join_keys, features=[r.feature for r in group],
                     output_names={r.feature: r.output_name for r in group}, statuses=statuses)
    return out


def _keys_of_entities(registry: Registry, entities: Sequence[str]) -> dict[str, str]:
    """The join keys that the names stand for; a join key stands for itself."""
    known = registry.entity_keys()
    known = {k: k for k in known.values()} | known
    unknown = [e for e in entities if e not in known]
    if unknown:
        raise DefinitionError(f"unknown entities {unknown}; known are {sorted(known)}")
    return {e: known[e] for e in entities}


def lookup_driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver-activity features of each request, which names its driver and its customer."""
    registry = load_registry(spark, tables_dir)
    snapshots = {v: view_snapshot_rows(spark, registry.view(v)) for v, _ in DRIVER_ACTIVITY.projections}
    requests = _requests(spark, tables_dir).select(
        "request_id", F.col("driver_id").alias("driver"), parse_integer_key(F.col("customer_key")).alias("customer"))
    return lookup_online_features(spark, requests, registry, snapshots, DRIVER_ACTIVITY, full_feature_names=True,
                                  entities=["driver", "customer"], statuses=True)


def lookup_all_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver, customer and pair features for each request, each view on its own keys."""
    registry = load_registry(spark, tables_dir)
    names = ["driver_hourly_stats", "customer_daily_profile", "customer_driver_combined"]
    snapshots = {n: view_snapshot_rows(spark, registry.view(n)) for n in names}
    requests = _requests(spark, tables_dir).withColumn("customer_id", parse_integer_key(F.col("customer_key")))
    refs = ([f"driver_hourly_stats:{f}" for f in DRIVER_FEATURES]
            + [f"customer_daily_profile:{f}" for f in ("current_balance", "avg_passenger_count", "lifetime_trip_count")]
            + [f"customer_driver_combined:{f}" for f in ("trips", "cancel_rate")])
    out = lookup_online_features(spark, requests, registry, snapshots, refs)
    return out.select("request_id", "driver_id", "customer_id", *DRIVER_FEATURES, "current_balance",
                      "avg_passenger_count", "lifetime_trip_count", "trips", "cancel_rate")


def lookup_driver_stats_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup with a PRESENT / NOT_FOUND status per feature."""
    out = lookup(_requests(spark, tables_dir), driver_snapshot(spark, tables_dir), join_keys=["driver_id"],
                 features=DRIVER_FEATURES, statuses=True)
    return out.select("request_id", "driver_id", *[c for f in DRIVER_FEATURES for c in (f, f"{f}_status")])


def _freshness(spark: SparkSession, tables_dir: str, max_age_seconds: int) -> DataFrame:
    return lookup(_requests(spark, tables_dir), driver_snapshot(spark, tables_dir), join_keys=["driver_id"],
                  features=DRIVER_FEATURES, statuses=True, max_age_seconds=max_age_seconds, as_of="requested_at")


def lookup_driver_stats_freshness(spark: SparkSession, tables_dir: str, max_age_seconds: int = 7200) -> DataFrame:
    """Lookup with statuses relative to each request's time; stale values are blanked."""
    out = _freshness(spark, tables_dir, max_age_seconds)
    return out.select("request_id", "driver_id", *[c for f in DRIVER_FEATURES for c in (f, f"{f}_status")])


def driver_feature_vectors(spark: SparkSession, tables_dir: str, fill: float = -1.0) -> DataFrame:
    """Looked-up driver features packed into an ordered DOUBLE vector with a fill value."""
    out = lookup(_requests(spark, tables_dir), driver_snapshot(spark, tables_dir), join_keys=["driver_id"],
                 features=DRIVER_FEATURES)
    return out.select("request_id", feature_vector(DRIVER_FEATURES, fill).alias("vector"))


def driver_lookup_metrics(spark: SparkSession, tables_dir: str, max_age_seconds: int = 7200) -> DataFrame:
    """Per feature: requested, not-found, stale and null-value counts of a lookup batch."""
    out = _freshness(spark, tables_dir, max_age_seconds)
    aggs = [F.count("*").alias("requested")]
    for f in DRIVER_FEATURES:
        s = F.col(f"{f}_status")
        aggs += [F.count_if(s == NOT_FOUND).alias(f"{f}__nf"), F.count_if(s == OUTSIDE_MAX_AGE).alias(f"{f}__st"),
                 F.count_if(s == NULL_VALUE).alias(f"{f}__nv")]
    row = out.agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col("requested"), F.col(f"{f}__nf").alias("not_found"),
                      F.col(f"{f}__st").alias("stale"), F.col(f"{f}__nv").alias("null_value")) for f in DRIVER_FEATURES]
    return row.select(F.inline(F.array(*items)))


_DRIVER_KEYS = [("driver_id", "INT64")]
_DRIVER_TYPES = [("conv_rate", "FLOAT"), ("acc_rate", "FLOAT"), ("avg_daily_trips", "INT32")]


def driver_snapshot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver snapshot as one encoded key-value cell per driver and feature."""
    return export_long(driver_snapshot(spark, tables_dir), _DRIVER_KEYS, _DRIVER_TYPES)


def driver_snapshot_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded cells of the driver snapshot decoded back into typed feature columns."""
    out = import_serving_dump(driver_snapshot_cells(spark, tables_dir), _DRIVER_KEYS, _DRIVER_TYPES)
    return out.select("driver_id", "event_ts", *DRIVER_FEATURES)


def entity_hash_records(spark: SparkSession, tables_dir: str, project: str = "rides") -> DataFrame:
    """One hash record per project and key, merging the driver, customer and pair views."""
    registry = load_registry(spark, tables_dir)
    views = []
    for name in ("driver_hourly_stats", "customer_daily_profile", "customer_driver_combined"):
        v = registry.view(name)
        snap = view_snapshot_rows(spark, v)
        feats = [(f.name, f.value_type) for f in v.features if f.name in snap.columns]
        views.append((name, snap, [(k, value_type_of(snap.schema[k].dataType)) for k in v.join_keys], feats))
    return export_entity_hash(project, views)


def driver_documents(spark: SparkSession, tables_dir: str, project: str = "rides", batch_size: int = 500,
                     root: str | None = None) -> DataFrame:
    """One document per driver for a document store, with hashed id and encoded values.

    The documents are written as files of up to ``batch_size`` each, so that a loader can send a
    file per request and send it again if the request fails.
    """
    root = root or work_dir(spark, "documents")
    documents = export_documents(project, "driver_hourly_stats", driver_snapshot(spark, tables_dir), _DRIVER_KEYS, _DRIVER_TYPES)
    documents.write.option("maxRecordsPerFile", batch_size).parquet(root)
    return spark.read.schema(documents.schema).parquet(root)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

def _latest_sql(where: str = "") -> str:
    cond = f" AND {where}" if where else ""
    return ("SELECT driver_id, datetime AS event_ts, created AS created_ts, conv_rate, acc_rate, avg_daily_trips "
            f"FROM driver_stats WHERE datetime IS NOT NULL{cond} "
            "QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY datetime DESC, created DESC NULLS LAST, "
            "conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1")


_SNAP = _latest_sql()
MATERIALIZE_PARTITIONED_PAIRS_SQL = (
    "SELECT customer_id, driver_id, event_timestamp AS event_ts, created_timestamp AS created_ts, trips, cancel_rate "
    "FROM pair_trips WHERE event_timestamp >= TIMESTAMPTZ '2026-10-10 06:00:00+00' "
    "AND event_timestamp < TIMESTAMPTZ '2026-11-20 18:00:00+00' "
    "QUALIFY row_number() OVER (PARTITION BY customer_id, driver_id ORDER BY event_timestamp DESC, "
    "created_timestamp DESC NULLS LAST, trips DESC NULLS LAST, cancel_rate DESC NULLS LAST) = 1")
OCTOBER_LATEST_DRIVER_STATS_SQL = _latest_sql(
    "datetime >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-11-01 00:00:00+00'")
MATERIALIZE_DRIVER_STATS_SQL = _latest_sql(
    "datetime >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-12-01 00:00:00+00'")
UPSERT_DRIVER_SNAPSHOT_SQL = (
    "WITH old AS (" + _latest_sql("datetime >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-12-01 00:00:00+00'")
    + "), batch AS (" + _latest_sql("datetime >= TIMESTAMPTZ '2026-10-15 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-10-16 00:00:00+00'")
    + ") SELECT * FROM batch UNION ALL SELECT * FROM old WHERE driver_id NOT IN (SELECT driver_id FROM batch)")
EXPIRE_DRIVER_SNAPSHOT_SQL = (f"SELECT * FROM ({_SNAP}) WHERE event_ts >= TIMESTAMPTZ '2026-11-30 12:00:00+00' "
                              "- INTERVAL 7200 SECOND")
LATEST_TRIPS_FROM_QUERY_SQL = (
    "SELECT driver_id, event_timestamp, created_timestamp, trips FROM pair_trips WHERE trips IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, "
    "trips DESC NULLS LAST) = 1")
LOOKUP_DRIVER_STATS_SQL = (f"SELECT r.request_id, r.driver_id, s.conv_rate, s.acc_rate, s.avg_daily_trips "
                           f"FROM lookup_requests r LEFT JOIN ({_SNAP}) s ON s.driver_id = r.driver_id")
LOOKUP_DRIVER_STATS_WITH_STATUS_SQL = (
    "SELECT r.request_id, r.driver_id, "
    + ", ".join(f"s.{f}, CASE WHEN s.driver_id IS NULL THEN 'NOT_FOUND' ELSE 'PRESENT' END AS {f}_status"
                for f in DRIVER_FEATURES)
    + f" FROM lookup_requests r LEFT JOIN ({_SNAP}) s ON s.driver_id = r.driver_id")


def _fresh_status(f: str) -> str:
    stale = "s.event_ts < r.requested_at - INTERVAL 7200 SECOND"
    missing = f"s.{f} IS NULL" + (f" OR isnan(s.{f})" if f != "avg_daily_trips" else "")
    return (f"CASE WHEN s.driver_id IS NULL THEN NULL WHEN {stale} THEN NULL ELSE s.{f} END AS {f}, "
            f"CASE WHEN s.driver_id IS NULL THEN 'NOT_FOUND' WHEN {stale} THEN 'OUTSIDE_MAX_AGE' "
            f"WHEN {missing} THEN 'NULL_VALUE' ELSE 'PRESENT' END AS {f}_status")


LOOKUP_DRIVER_STATS_FRESHNESS_SQL = (
    "SELECT r.request_id, r.driver_id, " + ", ".join(_fresh_status(f) for f in DRIVER_FEATURES)
    + f" FROM lookup_requests r LEFT JOIN ({_SNAP}) s ON s.driver_id = r.driver_id")
DRIVER_LOOKUP_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) AS requested, count(*) FILTER (WHERE {f}_status = 'NOT_FOUND') AS not_found, "
    f"count(*) FILTER (WHERE {f}_status = 'OUTSIDE_MAX_AGE') AS stale, "
    f"count(*) FILTER (WHERE {f}_status = 'NULL_VALUE') AS null_value FROM ({LOOKUP_DRIVER_STATS_FRESHNESS_SQL})"
    for f in DRIVER_FEATURES)
_CUST = ("SELECT customer_id, current_balance, avg_passenger_count, lifetime_trip_count FROM customer_profile "
         "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY datetime DESC, created DESC NULLS LAST, "
         "current_balance DESC NULLS LAST, avg_passenger_count DESC NULLS LAST, lifetime_trip_count DESC NULLS LAST) = 1")
_PAIR = ("SELECT customer_id, driver_id, trips, cancel_rate FROM pair_trips QUALIFY row_number() OVER "
         "(PARTITION BY customer_id, driver_id ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, "
         "trips DESC NULLS LAST, cancel_rate DESC NULLS LAST) = 1")
LOOKUP_ALL_VIEWS_SQL = (
    "WITH r AS (SELECT request_id, driver_id, CASE WHEN regexp_matches(regexp_replace(customer_key, '^\\s+|\\s+$', '', 'g'), "
    "'^[0-9]+$') THEN TRY_CAST(regexp_replace(customer_key, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS customer_id "
    "FROM lookup_requests) "
    "SELECT r.request_id, r.driver_id, r.customer_id, d.conv_rate, d.acc_rate, d.avg_daily_trips, c.current_balance, "
    "c.avg_passenger_count, c.lifetime_trip_count, p.trips, p.cancel_rate FROM r "
    f"LEFT JOIN ({_SNAP}) d ON d.driver_id = r.driver_id LEFT JOIN ({_CUST}) c ON c.customer_id = r.customer_id "
    f"LEFT JOIN ({_PAIR}) p ON p.customer_id = r.customer_id AND p.driver_id = r.driver_id")
VIEW_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS view_name, count(*) AS keys, max(newest) AS newest_event, "
    f"count(*) FILTER (WHERE newest < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL {ttl} SECOND) AS stale_keys "
    f"FROM (SELECT {keys}, max({ts}) AS newest FROM {t} WHERE {ts} IS NOT NULL GROUP BY {keys})"
    for v, t, keys, ts, ttl in (
        ("driver_hourly_stats", "driver_stats", "driver_id", "datetime", 7200),
        ("customer_daily_profile", "customer_profile", "customer_id", "datetime", 172800),
        ("customer_driver_combined", "pair_trips", "customer_id, driver_id", "event_timestamp", 86400)))
DRIVER_ROWS_MISSED_BY_LOADS_SQL = (
    "WITH l AS (SELECT * FROM load_intervals WHERE view_name = 'driver_hourly_stats' AND definition_hash = 'a41f09c2') "
    "SELECT d.* FROM driver_stats d WHERE EXISTS (SELECT 1 FROM l WHERE l.start_ts <= d.datetime AND d.datetime < l.end_ts) "
    "AND (d.created IS NULL OR d.created > (SELECT max(recorded_at) FROM l WHERE l.start_ts <= d.datetime AND d.datetime < l.end_ts))")
