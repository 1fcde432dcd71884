"""Ingest inputs that are malformed, incomplete or in another time zone."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.model import DefinitionError
from featurelake.operators.layouts import _proto_len_prefixed
from featurelake.session import work_dir
from featurelake.sources.files import read_ingest_input

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampType()), T.StructField("n", T.IntegerType())])


def written(spark, kind, rows):
    path = f"{work_dir(spark, 'input')}.{kind}"
    df = spark.createDataFrame(rows, "id string, at string, n string")
    getattr(df.write.option("header", "true"), kind)(path)
    return path


@pytest.mark.parametrize("kind", ["csv", "json", "parquet"])
def test_malformed_values_fail_and_name_their_column(spark, kind):
    good = ("1", "2026-01-10T00:00:00Z", None)
    rows = read_ingest_input(spark, written(spark, kind, [good]), ["id", "n"], SCHEMA).collect()
    assert [(r.id, r.n) for r in rows] == [(1, None)]
    for bad, column in ((("12x", good[1], "1"), "id"), (("1", "01/10/2026", "1"), "at")):
        with pytest.raises(Exception, match=f"column '{column}'"):
            read_ingest_input(spark, written(spark, kind, [good, bad]), ["id"], SCHEMA).collect()
    with pytest.raises(DefinitionError, match="'other' is missing"):
        read_ingest_input(spark, written(spark, kind, [good]), ["other"], SCHEMA)


@pytest.mark.parametrize(("length", "prefix"), [(127, "7f"), (128, "8001"), (20_000, "a09c01")])
def test_length_prefixes_of_long_bodies(spark, length, prefix):
    body = F.lit("x" * length).cast("binary")
    got = spark.range(1).select(F.hex(F.substring(_proto_len_prefixed(0x1A, body), 1, 1 + len(prefix) // 2))).first()[0]
    assert got.lower() == "1a" + prefix


def test_logged_times_don_t_depend_on_the_process_time_zone(spark):
    script = """
from datetime import datetime, timezone
from pyspark.sql import SparkSession
from featurelake.plans.serving import LoadLog
from featurelake.session import work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
log, at = LoadLog(spark, work_dir(spark, "log")), datetime(2026, 10, 16, tzinfo=timezone.utc)
log.append([("v", "h", at, at, at)])
assert log.resume_points() == {("v", "h"): at}, log.resume_points()
"""
    env = os.environ | {"TZ": "Asia/Tokyo", "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", script], env=env, check=True, timeout=300)
