"""Jobs around model training: derived features, a check for leaks, and a model that scores requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.model import Feature, FeatureView, Registry, Source
from featurelake.operators.activity import trailing_activity
from featurelake.operators.leakage import leaked_matches
from featurelake.operators.lookup import feature_vector
from featurelake.operators.mapping import resolve_references
from featurelake.operators.pit import spine_time_range
from featurelake.operators.snapshot import SnapshotStore
from featurelake.plans.catalog import load_registry, table
from featurelake.plans.retrieval import DRIVER_FEATURES, historical_features
from featurelake.plans.serving import LoadLog, lookup_online_features, materialize, view_snapshot_rows
from featurelake.session import work_dir

#: Stands in a feature vector for a null, NaN or missing value.
FILL = -1.0


def orders_with_driver_activity(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every order with its driver's order count and success rate over the seven days before the
    last midnight.

    The features are derived from the orders themselves, stored as the history of a view of their
    own, and loaded into its serving snapshot. They change at midnight only, so an order's own
    outcome is never among them.
    """
    root = root or work_dir(spark, "driver_activity")
    orders = table(spark, tables_dir, "trip_spine")
    activity = trailing_activity(orders.distinct(), "driver_id", "event_timestamp", F.col("order_is_success") == 1)
    activity = activity.withColumnsRenamed({"event_count": "orders_7d", "success_rate": "success_rate_7d"})
    activity.write.parquet(f"{root}/history")
    view = FeatureView(
        "driver_order_history", ("driver_id",), (Feature("orders_7d", "INT64"), Feature("success_rate_7d", "DOUBLE")),
        Source("parquet", "event_ts", path=f"{root}/history", schema=activity.schema), ttl_seconds=86_400, entities=("driver",))
    registry = Registry({view.name: view})
    first, last = spine_time_range(view.frame(spark), view.event_ts)
    if first is not None:
        store, log = SnapshotStore(spark, f"{root}/snapshots"), LoadLog(spark, f"{root}/loads")
        materialize(spark, registry, store, log, first, last + timedelta(microseconds=1))
    return historical_features(spark, orders, registry, [f"{view.name}:{f.name}" for f in view.features])


def leaked_order_features(spark: SparkSession, tables_dir: str,
                          views: Sequence[str] = ("driver_hourly_stats", "customer_daily_profile", "customer_driver_combined")) -> DataFrame:
    """Orders whose features were written only after the order, with the rows known at the time."""
    registry, orders = load_registry(spark, tables_dir), table(spark, tables_dir, "trip_spine").distinct()
    found = []
    for view in map(registry.view, views):
        spine = orders.select("order_id", *view.join_keys, "event_timestamp")
        leaks = leaked_matches(spine, view.frame(spark, []), keys=view.join_keys, event_ts=view.event_ts,
                               created_ts=view.created_ts, ttl_seconds=view.ttl)
        found.append(leaks.select("order_id", F.lit(view.name).alias("view_name"), "event_ts", "created_ts", "known_event_ts", "known_created_ts"))
    return reduce(DataFrame.unionByName, found)


def train_classifier(training: DataFrame, registry: Registry, refs: Sequence[str], label: str, path: str, penalty: float = 0.005) -> None:
    """Fit a logistic regression to a training set and save it with its feature references.

    It minimises the mean log loss plus ``penalty`` times the sum of the squared weights. Rows
    without a label take no part.
    """
    names = [r.output_name for r in resolve_references(registry, refs)]
    rows = training.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), array_to_vector(feature_vector(names, FILL)).alias("features"))
    # Spark halves the squared weights; features keep their scale in the penalty
    model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-7, maxIter=500, family="binomial").fit(rows)
    model.write().save(f"{path}/model")
    spark = training.sparkSession
    spark.createDataFrame([(list(refs),)], "refs array<string>").coalesce(1).write.json(f"{path}/features")


def score_requests(requests: DataFrame, registry: Registry, snapshots: dict[str, DataFrame], path: str) -> DataFrame:
    """Requests with the ``score`` of the model saved at ``path``, from the features it was trained
    on, as the serving snapshots hold them."""
    spark = requests.sparkSession
    refs = spark.read.schema("refs array<string>").json(f"{path}/features").first()["refs"]
    names = [r.output_name for r in resolve_references(registry, refs)]
    found = lookup_online_features(spark, requests, registry, snapshots, refs)
    vectors = found.select(*requests.columns, array_to_vector(feature_vector(names, FILL)).alias("features"))
    scored = LogisticRegressionModel.load(f"{path}/model").transform(vectors)
    return scored.select(*requests.columns, vector_to_array("probability")[1].alias("score"))


def requests_scored_for_success(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A model of order success, trained on drivers' features as of each order, scores the lookup
    requests from the drivers' stored snapshot."""
    root = root or work_dir(spark, "success_model")
    registry = load_registry(spark, tables_dir)
    view = registry.view("driver_hourly_stats")
    refs = [f"{view.name}:{f}" for f in DRIVER_FEATURES]
    training = historical_features(spark, table(spark, tables_dir, "trip_spine"), registry, refs)
    train_classifier(training, registry, refs, "order_is_success", root)
    store = SnapshotStore(spark, f"{root}/snapshots")
    store.write(view.name, view_snapshot_rows(spark, view), view.join_keys)
    requests = table(spark, tables_dir, "lookup_requests").select("request_id", "driver_id")
    return score_requests(requests, registry, {view.name: store.read(view.name)}, root)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

ORDERS_WITH_DRIVER_ACTIVITY_SQL = """
WITH orders AS (SELECT DISTINCT * FROM trip_spine WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL),
midnights AS (
    SELECT unnest(generate_series(date_trunc('day', min(event_timestamp)), max(event_timestamp), INTERVAL 1 DAY)) AS event_ts FROM orders),
activity AS (
    SELECT driver_id, event_ts, count(*) AS orders_7d, count(*) FILTER (order_is_success = 1) / count(*) AS success_rate_7d
    FROM orders JOIN midnights ON event_timestamp < event_ts AND event_timestamp >= event_ts - INTERVAL 7 DAY GROUP BY ALL),
spine AS (SELECT *, row_number() OVER () AS row_id FROM trip_spine)
SELECT s.order_id, s.driver_id, s.customer_id, s.order_is_success, s.event_timestamp, a.orders_7d, a.success_rate_7d
FROM spine s LEFT JOIN activity a
    ON a.driver_id = s.driver_id AND a.event_ts <= s.event_timestamp AND a.event_ts >= s.event_timestamp - INTERVAL 86400 SECOND
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY a.event_ts DESC) = 1
"""


def _leaks_sql(view: str, source: str, keys: Sequence[str], event_ts: str, created_ts: str, ttl: int) -> str:
    on = " AND ".join(f"f.{k} = o.{k}" for k in keys)
    return f"""
SELECT order_id, '{view}' AS view_name, max(event_ts) FILTER (place = 1) AS event_ts, max(created_ts) FILTER (place = 1) AS created_ts,
    max(event_ts) FILTER (known = 1 AND created_ts <= t) AS known_event_ts, max(created_ts) FILTER (known = 1 AND created_ts <= t) AS known_created_ts
FROM (
    SELECT o.order_id, o.event_timestamp AS t, f.{event_ts} AS event_ts, f.{created_ts} AS created_ts,
        row_number() OVER (PARTITION BY o.order_id ORDER BY f.{event_ts} DESC, f.{created_ts} DESC NULLS LAST) AS place,
        row_number() OVER (PARTITION BY o.order_id, coalesce(f.{created_ts} <= o.event_timestamp, false)
                           ORDER BY f.{event_ts} DESC, f.{created_ts} DESC NULLS LAST) AS known
    FROM (SELECT DISTINCT * FROM trip_spine) o JOIN {source} f
        ON {on} AND f.{event_ts} <= o.event_timestamp AND f.{event_ts} >= o.event_timestamp - INTERVAL {ttl} SECOND)
GROUP BY order_id
HAVING NOT coalesce(bool_or(created_ts <= t) FILTER (place = 1), false)"""


LEAKED_ORDER_FEATURES_SQL = " UNION ALL ".join([
    _leaks_sql("driver_hourly_stats", "driver_stats", ["driver_id"], "datetime", "created", 7200),
    _leaks_sql("customer_daily_profile", "customer_profile", ["customer_id"], "datetime", "created", 172800),
    _leaks_sql("customer_driver_combined", "pair_trips", ["customer_id", "driver_id"], "event_timestamp", "created_timestamp", 86400),
])
