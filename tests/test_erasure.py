"""Erased customers leave histories, snapshots and all earlier versions; everybody else stays."""

from __future__ import annotations

from collections import Counter

import pytest

from featurelake.operators.snapshot import SnapshotStore
from featurelake.plans import erasure
from featurelake.session import read_table

duckdb = pytest.importorskip("duckdb")

CUTOFF = "2026-11-28T00:00:00Z"


def bag(df):
    return Counter(str(r) for r in df.collect())


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_nothing_stored_holds_erased_customers(spark, request, tables, tmp_path):
    path, root = request.getfixturevalue(tables), str(tmp_path / "erasure")
    erased = {r.customer_id: r for r in erasure.erased_inactive_customers(spark, path, CUTOFF, root).collect()}
    assert erased
    for name, (_, count) in erasure.CUSTOMER_HISTORIES.items():
        before, after = read_table(spark, path, name), spark.read.parquet(f"{root}/{name}/kept")
        gone = before["customer_id"].isin(*erased)
        assert bag(after) == bag(before.where(gone.isNull() | ~gone))
        assert before.where(gone).count() == sum(r[count] for r in erased.values())
    for name in erasure.CUSTOMER_VIEWS:
        assert SnapshotStore(spark, f"{root}/snapshots").read(name).count() > 0
    files = duckdb.sql(f"SELECT DISTINCT filename FROM read_parquet('{root}/**/*.parquet', union_by_name=true, filename=true, "
                       f"hive_partitioning=false) WHERE customer_id IN {(*erased, -1)}").fetchall()
    assert files and all("/erased/" in f for f, in files)
