"""Jobs over the given tables against their reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from featurelake.plans import erasure, ingestion, quality, retrieval, serving, training, transforms

duckdb = pytest.importorskip("duckdb")

TABLES = ["driver_stats", "customer_profile", "pair_trips", "trip_spine", "feature_stream", "lookup_requests",
          "feature_registry", "load_intervals"]

CASES = [
    ("asof_join", retrieval.orders_with_latest_driver_stats, retrieval.ORDERS_WITH_LATEST_DRIVER_STATS_SQL),
    ("asof_join_ttl", retrieval.orders_with_driver_stats, retrieval.ORDERS_WITH_DRIVER_STATS_SQL),
    ("asof_join_created", retrieval.orders_with_customer_profile, retrieval.ORDERS_WITH_CUSTOMER_PROFILE_SQL),
    ("asof_join_composite", retrieval.orders_with_pair_history, retrieval.ORDERS_WITH_PAIR_HISTORY_SQL),
    ("training_set", retrieval.orders_training_set, retrieval.ORDERS_TRAINING_SET_SQL),
    ("match_rate", retrieval.orders_match_rate, retrieval.ORDERS_MATCH_RATE_SQL),
    ("latest_per_key", serving.october_latest_driver_stats, serving.OCTOBER_LATEST_DRIVER_STATS_SQL),
    ("lookup_freshness", serving.lookup_driver_stats_freshness, serving.LOOKUP_DRIVER_STATS_FRESHNESS_SQL),
    ("lookup_multi_view", serving.lookup_all_views, serving.LOOKUP_ALL_VIEWS_SQL),
    ("late_rows_missed", serving.driver_rows_missed_by_loads, serving.DRIVER_ROWS_MISSED_BY_LOADS_SQL),
    ("feature_freshness", serving.view_freshness, serving.VIEW_FRESHNESS_SQL),
    ("interval_join", transforms.orders_driver_stats_windows, transforms.ORDERS_DRIVER_STATS_WINDOWS_SQL),
    ("cast_request_keys", transforms.request_customer_ids, transforms.REQUEST_CUSTOMER_IDS_SQL),
    ("restrict_to_entities", transforms.requested_driver_history, transforms.REQUESTED_DRIVER_HISTORY_SQL),
    ("feature_profile", quality.driver_feature_profile, quality.DRIVER_FEATURE_PROFILE_SQL),
    ("feature_cross_stats", quality.driver_feature_correlations, quality.DRIVER_FEATURE_CORRELATIONS_SQL),
    ("validate_dataset", quality.validate_driver_stats, quality.VALIDATE_DRIVER_STATS_SQL),
    ("feature_drift", quality.trips_monthly_drift, quality.TRIPS_MONTHLY_DRIFT_SQL),
    ("training_set_from_sql", retrieval.successful_orders_training_set, retrieval.SUCCESSFUL_ORDERS_TRAINING_SET_SQL),
    ("feature_service", retrieval.driver_activity_features, retrieval.DRIVER_ACTIVITY_FEATURES_SQL),
    ("build_training_table", retrieval.build_orders_training_table, retrieval.BUILD_ORDERS_TRAINING_TABLE_SQL),
    ("scan_query", serving.latest_trips_from_query, serving.LATEST_TRIPS_FROM_QUERY_SQL),
    ("lookup_metrics", serving.driver_lookup_metrics, serving.DRIVER_LOOKUP_METRICS_SQL),
    ("conform_types", transforms.conformed_driver_stats, transforms.CONFORMED_DRIVER_STATS_SQL),
    ("scan_parquet", ingestion.scan_driver_history, ingestion.SCAN_DRIVER_HISTORY_SQL),
    ("ingest_append", ingestion.append_profiles, ingestion.SCAN_PROFILE_TABLE_SQL),
    ("ingest_partitioned", ingestion.partitioned_pair_history, ingestion.PARTITIONED_PAIR_HISTORY_SQL),
    ("read_ingest_input", ingestion.pair_history_from_files, ingestion.PAIR_HISTORY_SQL),
    ("stage_entities", ingestion.staged_orders, ingestion.STAGED_ORDERS_SQL),
    ("export_dataset", ingestion.exported_training_set, retrieval.ORDERS_TRAINING_SET_SQL),
    ("scan_table", ingestion.scan_profile_table, ingestion.SCAN_PROFILE_TABLE_SQL),
    ("ingest_table", ingestion.orders_catalog_table, ingestion.ORDERS_SQL),
    ("driver_activity", training.orders_with_driver_activity, training.ORDERS_WITH_DRIVER_ACTIVITY_SQL),
    ("erased_customers", erasure.erased_inactive_customers, erasure.ERASED_INACTIVE_CUSTOMERS_SQL),
    ("leaked_features", training.leaked_order_features, training.LEAKED_ORDER_FEATURES_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables, name, job, sql):
    path, con = tables
    got = _bag(job(spark, path).collect())
    want = _bag(con.execute(sql).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_skew_between_training_and_lookup_values(spark, small_tables):
    jobs = (retrieval.orders_with_driver_stats, serving.lookup_driver_stats)
    train, serve = (Counter(r[0] for r in job(spark, small_tables).select("avg_daily_trips").collect() if r[0] is not None) for job in jobs)
    row = quality.trips_training_serving_skew(spark, small_tables).first()
    assert (row.training_n, row.serving_n) == (train.total(), serve.total())
    assert row.linf == pytest.approx(max(abs(train[v] / train.total() - serve[v] / serve.total()) for v in train | serve))
