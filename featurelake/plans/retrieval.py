"""Point-in-time retrieval: training sets from a spine and registered views.

``historical_features`` resolves feature references on the driver, looks up the spine's first
and last time and returns a DataFrame: one point-in-time join per set of join keys, which takes
all views with these keys (each with its own TTL), chained so every spine row and column is kept,
over no more history than can match. The job functions below run it over a folder of tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.timestamps import naive_as_utc
from featurelake.model import DefinitionError, FeatureService, Registry
from featurelake.operators.inference import require_agreeing_keys
from featurelake.operators.latest import time_range_filter
from featurelake.operators.mapping import group_by_view, resolve_references
from featurelake.operators.pit import History, join_histories, matchable_range, point_in_time_join, spine_time_range
from featurelake.plans.catalog import DRIVER_ACTIVITY, load_registry, table
from featurelake.session import work_dir

ORDER_COLUMNS = ["order_id", "driver_id", "customer_id", "order_is_success", "event_timestamp"]
DRIVER_FEATURES = ["conv_rate", "acc_rate", "avg_daily_trips"]
CUSTOMER_FEATURES = ["current_balance", "avg_passenger_count", "lifetime_trip_count"]
PAIR_FEATURES = ["trips", "cancel_rate"]
TRAINING_REFS = (
    [f"driver_hourly_stats:{f}" for f in DRIVER_FEATURES]
    + [f"customer_daily_profile:{f}" for f in CUSTOMER_FEATURES]
    + [f"customer_driver_combined:{f}" for f in PAIR_FEATURES]
)


def spine_time_column(spine: DataFrame, preferred: str = "event_timestamp") -> str:
    """``event_timestamp`` if present, else the spine's sole timestamp column."""
    if preferred in spine.columns:
        return preferred
    stamps = [f.name for f in spine.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    if len(stamps) != 1:
        raise DefinitionError(f"cannot tell the spine's time column among {stamps or 'no timestamp columns'}")
    return stamps[0]


def historical_features(
    spark: SparkSession,
    spine: DataFrame,
    registry: Registry,
    refs: Sequence[str] | FeatureService,
    full_feature_names: bool = False,
    match_indicators: bool = False,
    bucket_seconds: int | dict[str, int] | None = None,
) -> DataFrame:
    """The spine with the as-of value of every referenced feature.

    Unknown views or features and output-name collisions fail before any job runs. A spine
    missing a view's join key fails. Naive (TIMESTAMP_NTZ) spine times are read as UTC.
    With ``match_indicators`` a boolean ``<view>__matched`` column per view tells whether a
    feature row was found within its TTL. ``bucket_seconds`` (one value, or one per view name)
    sets the time bucket that splits each key's history over tasks; narrower buckets spread a
    hot key further at the cost of copying more boundary rows.
    """
    if isinstance(refs, FeatureService):
        refs = refs.references()
    resolved = resolve_references(registry, refs, full_feature_names)
    ts = spine_time_column(spine)
    if isinstance(spine.schema[ts].dataType, T.TimestampNTZType):
        spine = spine.withColumn(ts, naive_as_utc(F.col(ts)))
    clash = [r.output_name for r in resolved if r.output_name in spine.columns]
    if clash:
        raise DefinitionError(f"feature name(s) {clash} collide with spine columns")
    views = group_by_view(resolved)
    for view, _ in views:
        missing = [k for k in view.join_keys if k not in spine.columns]
        if missing:
            raise DefinitionError(f"spine lacks join key(s) {missing} of view {view.name!r}")
    require_agreeing_keys(spark, registry, [view for view, _ in views])
    spine_range = spine_time_range(spine, ts)
    histories: dict[tuple, list[History]] = {}  # by join keys and bucket width
    for view, group in views:
        feats = [r.feature for r in group]
        width = bucket_seconds.get(view.name) if isinstance(bucket_seconds, dict) else bucket_seconds
        histories.setdefault((view.join_keys, width), []).append(History(
            view.frame(spark, feats, *matchable_range(spine_range, view.ttl)), view.event_ts, feats, view.created_ts, view.ttl,
            {r.feature: r.output_name for r in group}, f"{view.name}__matched" if match_indicators else None))
    out = spine
    for (keys, width), same_keys in histories.items():
        out = join_histories(out, same_keys, join_keys=keys, spine_ts=ts, bucket_seconds=width)
    outputs = [r.output_name for _, group in views for r in group]
    return out.select(*spine.columns, *outputs, *[f"{view.name}__matched" for view, _ in views if match_indicators])


# --- jobs over a folder of tables ------------------------------------------------------

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "trip_spine")


def orders_with_latest_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the driver statistics current at the order time, with no age limit."""
    orders = _orders(spark, tables_dir)
    _, last = spine_time_range(orders, "event_timestamp")
    history = time_range_filter(table(spark, tables_dir, "driver_stats"), "datetime", end=last, end_inclusive=True)
    return point_in_time_join(
        orders, history,
        join_keys=["driver_id"], feature_ts="datetime", created_ts="created", feature_columns=DRIVER_FEATURES,
    )


def _single_view_join(spark: SparkSession, tables_dir: str, view_name: str, features: list[str]) -> DataFrame:
    registry = load_registry(spark, tables_dir)
    return historical_features(spark, _orders(spark, tables_dir), registry, [f"{view_name}:{f}" for f in features])


def orders_with_driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with driver statistics no older than the view's TTL (two hours)."""
    return _single_view_join(spark, tables_dir, "driver_hourly_stats", DRIVER_FEATURES)


def orders_with_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer profile as of its time; the latest created version wins ties."""
    return _single_view_join(spark, tables_dir, "customer_daily_profile", CUSTOMER_FEATURES)


def orders_with_pair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer-and-driver pair history, matched on both keys."""
    return _single_view_join(spark, tables_dir, "customer_driver_combined", PAIR_FEATURES)


def orders_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with driver, customer and pair features as of its time."""
    return historical_features(spark, _orders(spark, tables_dir), load_registry(spark, tables_dir), TRAINING_REFS)


def build_orders_training_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Resolve views, build the training set with full feature names, write it as Parquet and
    return the written table."""
    registry = load_registry(spark, tables_dir)
    result = historical_features(spark, _orders(spark, tables_dir), registry, TRAINING_REFS, full_feature_names=True)
    path = output or work_dir(spark, "training_table")
    result.write.parquet(path)
    return spark.read.parquet(path)


def successful_orders_training_set(spark: SparkSession, tables_dir: str,
                                   spine_sql: str = "SELECT order_id, driver_id, order_is_success, event_timestamp "
                                                    "FROM trip_spine WHERE order_is_success = 1") -> DataFrame:
    """A training set whose spine is SQL text over the registered tables."""
    _orders(spark, tables_dir).createOrReplaceTempView("trip_spine")
    spine = spark.sql(spine_sql)
    return historical_features(spark, spine, load_registry(spark, tables_dir),
                               [f"driver_hourly_stats:{f}" for f in DRIVER_FEATURES])


def orders_selected_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two features from two views, named ``view__feature``."""
    refs = ["driver_hourly_stats:conv_rate", "customer_daily_profile:current_balance"]
    return historical_features(spark, _orders(spark, tables_dir), load_registry(spark, tables_dir), refs,
                               full_feature_names=True)


def driver_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver-activity feature service retrieved for every order."""
    return historical_features(spark, _orders(spark, tables_dir), load_registry(spark, tables_dir), DRIVER_ACTIVITY,
                               full_feature_names=True)


def orders_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view, the share of orders that found a feature row within the view's TTL."""
    registry = load_registry(spark, tables_dir)
    ts = historical_features(spark, _orders(spark, tables_dir), registry, TRAINING_REFS, match_indicators=True)
    views = ["driver_hourly_stats", "customer_daily_profile", "customer_driver_combined"]
    row = ts.agg(F.count("*").alias("spine_rows"),
                 *[F.count_if(F.col(f"{v}__matched")).alias(v) for v in views])
    items = [F.struct(F.lit(v).alias("view_name"), F.col("spine_rows"), F.col(v).alias("matched")) for v in views]
    return row.select(F.inline(F.array(*items))).withColumn(
        "rate", F.when(F.col("spine_rows") > 0, F.col("matched") / F.col("spine_rows"))
    )


def trips_label_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift between each avg_daily_trips value and the order label in the driver training set.

    A lift far from 1 marks values that carry label information; values seen only with one
    label, or rare values with extreme lift, are worth a look before training.
    """
    from featurelake.operators.stats import categorical_lift

    ts = orders_with_driver_stats(spark, tables_dir)
    return categorical_lift(ts, "avg_daily_trips", "order_is_success").withColumnRenamed(
        "x_value", "avg_daily_trips").withColumnRenamed("y_value", "order_is_success")


def resolved_feature_references(spark: SparkSession, tables_dir: str,
                                refs: Sequence[str] = ("driver_hourly_stats:conv_rate", "driver_hourly_stats:avg_daily_trips",
                                                       "customer_daily_profile:current_balance",
                                                       "customer_driver_combined:trips", "driver_stream_stats:acc_rate")) -> DataFrame:
    """Each reference resolved to its view, type, join keys, TTL and full output name."""
    registry = load_registry(spark, tables_dir)
    rows = [
        (r.view.name, r.feature, r.view.feature(r.feature).value_type, list(r.view.join_keys), r.view.ttl,
         f"{r.view.name}__{r.feature}")
        for r in resolve_references(registry, refs, full_feature_names=True)
    ]
    return spark.createDataFrame(
        rows, "view_name string, feature_name string, value_type string, join_keys array<string>, "
              "ttl_seconds bigint, output_name string"
    )


# --- reference SQL (DuckDB dialect) of what the retrieval jobs return ----------------------

def _asof_sql(spine: str, feature_table: str, keys: list[str], ts: str, created: str, features: list[str],
              ttl_seconds: int | None) -> str:
    on = " AND ".join(f"f.{k} = s.{k}" for k in keys)
    ttl = f" AND f.{ts} >= s.event_timestamp - INTERVAL {ttl_seconds} SECOND" if ttl_seconds else ""
    feats = ", ".join(f"f.{c}" for c in features)
    tie = "".join(f", f.{c} DESC NULLS LAST" for c in features)
    return (
        f"SELECT s.__rid, {feats}, row_number() OVER (PARTITION BY s.__rid ORDER BY f.{ts} DESC NULLS LAST, "
        f"f.{created} DESC NULLS LAST{tie}) AS __rn FROM {spine} s LEFT JOIN {feature_table} f ON {on} "
        f"AND f.{ts} <= s.event_timestamp{ttl}"
    )


_SPINE_CTE = "s AS (SELECT *, row_number() OVER () AS __rid FROM trip_spine)"
_ORDER_COLS = "s.order_id, s.driver_id, s.customer_id, s.order_is_success, s.event_timestamp"


def _single_asof_sql(feature_table, keys, ts, created, features, ttl):
    return (
        f"WITH {_SPINE_CTE}, m AS ({_asof_sql('s', feature_table, keys, ts, created, features, ttl)}) "
        f"SELECT {_ORDER_COLS}, {', '.join('m.' + c for c in features)} FROM s JOIN m ON m.__rid = s.__rid AND m.__rn = 1"
    )


ORDERS_WITH_LATEST_DRIVER_STATS_SQL = _single_asof_sql("driver_stats", ["driver_id"], "datetime", "created", DRIVER_FEATURES, None)
ORDERS_WITH_DRIVER_STATS_SQL = _single_asof_sql("driver_stats", ["driver_id"], "datetime", "created", DRIVER_FEATURES, 7200)
ORDERS_WITH_CUSTOMER_PROFILE_SQL = _single_asof_sql("customer_profile", ["customer_id"], "datetime", "created",
                                                    CUSTOMER_FEATURES, 172800)
ORDERS_WITH_PAIR_HISTORY_SQL = _single_asof_sql("pair_trips", ["customer_id", "driver_id"], "event_timestamp",
                                                "created_timestamp", PAIR_FEATURES, 86400)
ORDERS_TRAINING_SET_SQL = (
    f"WITH {_SPINE_CTE}, "
    f"d AS ({_asof_sql('s', 'driver_stats', ['driver_id'], 'datetime', 'created', DRIVER_FEATURES, 7200)}), "
    f"c AS ({_asof_sql('s', 'customer_profile', ['customer_id'], 'datetime', 'created', CUSTOMER_FEATURES, 172800)}), "
    f"p AS ({_asof_sql('s', 'pair_trips', ['customer_id', 'driver_id'], 'event_timestamp', 'created_timestamp', PAIR_FEATURES, 86400)}) "
    f"SELECT {_ORDER_COLS}, {', '.join('d.' + c for c in DRIVER_FEATURES)}, {', '.join('c.' + c for c in CUSTOMER_FEATURES)}, "
    f"{', '.join('p.' + c for c in PAIR_FEATURES)} FROM s "
    "JOIN d ON d.__rid = s.__rid AND d.__rn = 1 JOIN c ON c.__rid = s.__rid AND c.__rn = 1 "
    "JOIN p ON p.__rid = s.__rid AND p.__rn = 1"
)
SUCCESSFUL_ORDERS_TRAINING_SET_SQL = (
    "WITH s AS (SELECT order_id, driver_id, order_is_success, event_timestamp, row_number() OVER () AS __rid "
    "FROM trip_spine WHERE order_is_success = 1), "
    f"m AS ({_asof_sql('s', 'driver_stats', ['driver_id'], 'datetime', 'created', DRIVER_FEATURES, 7200)}) "
    "SELECT s.order_id, s.driver_id, s.order_is_success, s.event_timestamp, m.conv_rate, m.acc_rate, m.avg_daily_trips "
    "FROM s JOIN m ON m.__rid = s.__rid AND m.__rn = 1"
)
ORDERS_SELECTED_FEATURES_SQL = (
    f"WITH {_SPINE_CTE}, "
    f"d AS ({_asof_sql('s', 'driver_stats', ['driver_id'], 'datetime', 'created', ['conv_rate'], 7200)}), "
    f"c AS ({_asof_sql('s', 'customer_profile', ['customer_id'], 'datetime', 'created', ['current_balance'], 172800)}) "
    f"SELECT {_ORDER_COLS}, d.conv_rate AS driver_hourly_stats__conv_rate, "
    "c.current_balance AS customer_daily_profile__current_balance FROM s "
    "JOIN d ON d.__rid = s.__rid AND d.__rn = 1 JOIN c ON c.__rid = s.__rid AND c.__rn = 1"
)
DRIVER_ACTIVITY_FEATURES_SQL = (
    f"WITH {_SPINE_CTE}, "
    f"d AS ({_asof_sql('s', 'driver_stats', ['driver_id'], 'datetime', 'created', ['conv_rate', 'acc_rate'], 7200)}), "
    f"p AS ({_asof_sql('s', 'pair_trips', ['customer_id', 'driver_id'], 'event_timestamp', 'created_timestamp', ['trips'], 86400)}) "
    f"SELECT {_ORDER_COLS}, d.conv_rate AS driver_hourly_stats__conv_rate, d.acc_rate AS driver_hourly_stats__acc_rate, "
    "p.trips AS customer_driver_combined__trips FROM s "
    "JOIN d ON d.__rid = s.__rid AND d.__rn = 1 JOIN p ON p.__rid = s.__rid AND p.__rn = 1"
)
BUILD_ORDERS_TRAINING_TABLE_SQL = (
    "SELECT order_id, driver_id, customer_id, order_is_success, event_timestamp, "
    "conv_rate AS driver_hourly_stats__conv_rate, acc_rate AS driver_hourly_stats__acc_rate, "
    "avg_daily_trips AS driver_hourly_stats__avg_daily_trips, current_balance AS customer_daily_profile__current_balance, "
    "avg_passenger_count AS customer_daily_profile__avg_passenger_count, "
    "lifetime_trip_count AS customer_daily_profile__lifetime_trip_count, trips AS customer_driver_combined__trips, "
    f"cancel_rate AS customer_driver_combined__cancel_rate FROM ({ORDERS_TRAINING_SET_SQL})"
)
ORDERS_MATCH_RATE_SQL = (
    f"WITH {_SPINE_CTE}, "
    "d AS (SELECT s.__rid, count(f.driver_id) AS n FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id "
    "AND f.datetime <= s.event_timestamp AND f.datetime >= s.event_timestamp - INTERVAL 7200 SECOND GROUP BY s.__rid), "
    "c AS (SELECT s.__rid, count(f.customer_id) AS n FROM s LEFT JOIN customer_profile f ON f.customer_id = s.customer_id "
    "AND f.datetime <= s.event_timestamp AND f.datetime >= s.event_timestamp - INTERVAL 172800 SECOND GROUP BY s.__rid), "
    "p AS (SELECT s.__rid, count(f.driver_id) AS n FROM s LEFT JOIN pair_trips f ON f.customer_id = s.customer_id "
    "AND f.driver_id = s.driver_id AND f.event_timestamp <= s.event_timestamp "
    "AND f.event_timestamp >= s.event_timestamp - INTERVAL 86400 SECOND GROUP BY s.__rid) "
    "SELECT 'driver_hourly_stats' AS view_name, count(*) AS spine_rows, count(*) FILTER (WHERE n > 0) AS matched, "
    "count(*) FILTER (WHERE n > 0) / count(*) AS rate FROM d "
    "UNION ALL SELECT 'customer_daily_profile', count(*), count(*) FILTER (WHERE n > 0), count(*) FILTER (WHERE n > 0) / count(*) FROM c "
    "UNION ALL SELECT 'customer_driver_combined', count(*), count(*) FILTER (WHERE n > 0), count(*) FILTER (WHERE n > 0) / count(*) FROM p"
)

TRIPS_LABEL_LIFT_SQL = (
    f"WITH t AS ({ORDERS_WITH_DRIVER_STATS_SQL}), "
    "j AS (SELECT avg_daily_trips AS x, order_is_success AS y, count(*) AS n_xy FROM t "
    "WHERE avg_daily_trips IS NOT NULL AND order_is_success IS NOT NULL GROUP BY 1, 2), "
    "px AS (SELECT x, sum(n_xy) AS n_x FROM j GROUP BY 1), py AS (SELECT y, sum(n_xy) AS n_y FROM j GROUP BY 1) "
    "SELECT CAST(j.x AS VARCHAR) AS avg_daily_trips, CAST(j.y AS VARCHAR) AS order_is_success, j.n_xy, "
    "j.n_xy * (SELECT sum(n_xy) FROM j) / (px.n_x * py.n_y) AS lift FROM j JOIN px USING (x) JOIN py USING (y)"
)
