"""Parsing raw driver-statistics messages into typed rows, with a cause for each reject.

The payload is parsed once into a VARIANT (``try_parse_json``), so JSON types can be told
apart exactly: an integer ``driver_id`` is valid, the same digits in a string are not. All
of it is built-in expressions, usable in batch and in streaming queries alike.

A message is valid when the payload is a JSON object whose ``driver_id`` is a JSON integer
within BIGINT; ``event_ts`` is time text in a known style; ``created_ts`` is absent, null or
such text; ``conv`` and ``acc`` are JSON numbers or null; ``trips_avg`` is absent, null or a
JSON integer within INT range. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.timestamps import parse_time_text

# Raw payload field names and the view names they map to.
PAYLOAD_RENAMES = {"conv": "conv_rate", "acc": "acc_rate", "trips_avg": "avg_daily_trips"}
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(field: Column) -> Column:
    """Type name of a variant field: ``absent`` when missing, ``VOID`` for JSON null.

    Written without CASE branches so that Spark's common-subexpression elimination parses
    the payload once per row however often the fields are used.
    """
    return F.coalesce(F.regexp_extract(F.schema_of_variant(field), r"^([A-Z]+)", 1), F.lit("absent"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INT_TYPES, "DECIMAL", "DOUBLE", "FLOAT")


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add parsed fields (raw names), ``valid`` and ``cause`` (null when valid) to messages."""
    # The payload is parsed once, in a generator: filters on the parsed fields (such as
    # ``valid``) then stay above it instead of being pushed down with the parse inlined into
    # every reference.
    df = messages.select("*", F.explode(F.array(F.try_parse_json(F.col(payload)))).alias("__v"))
    fields = {n: _field(F.col("__v"), n) for n in ("driver_id", "event_ts", "created_ts", "conv", "acc", "trips_avg")}
    kinds = {n: _kind(f) for n, f in fields.items()}
    df = df.select(
        "*",
        *[kinds[n].alias(f"__kind_{n}") for n in fields],
        F.when(kinds["driver_id"].isin(*_INT_TYPES), F.try_variant_get(F.col("__v"), "$.driver_id", "bigint")).alias("driver_id"),
        F.when(kinds["event_ts"] == "STRING", parse_time_text(F.try_variant_get(F.col("__v"), "$.event_ts", "string"))).alias("event_ts"),
        F.when(kinds["created_ts"] == "STRING", parse_time_text(F.try_variant_get(F.col("__v"), "$.created_ts", "string"))).alias("created_ts"),
        F.when(_is_number(kinds["conv"]), F.try_variant_get(F.col("__v"), "$.conv", "float")).alias("conv"),
        F.when(_is_number(kinds["acc"]), F.try_variant_get(F.col("__v"), "$.acc", "float")).alias("acc"),
        F.when(kinds["trips_avg"].isin(*_INT_TYPES), F.try_variant_get(F.col("__v"), "$.trips_avg", "int")).alias("trips_avg"),
    )
    k = {n: F.col(f"__kind_{n}") for n in fields}
    absent = {n: k[n].isin("absent", "VOID") for n in fields}
    # every check is evaluated on every row (no CASE chain), and all causes found are kept
    checks = [
        (F.col("__v").isNull(), "payload is not valid JSON"),
        (F.col("__v").isNotNull() & ~F.coalesce(F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit(False)),
         "payload is not a JSON object"),
        (absent["driver_id"], "driver_id missing"),
        (~absent["driver_id"] & F.col("driver_id").isNull(), "driver_id is not a JSON integer"),
        (absent["event_ts"], "event_ts missing"),
        (~absent["event_ts"] & F.col("event_ts").isNull(), "event_ts is not a known time format"),
        (~absent["created_ts"] & F.col("created_ts").isNull(), "created_ts is not a known time format"),
        (~absent["conv"] & F.col("conv").isNull(), "conv is not a JSON number"),
        (~absent["acc"] & F.col("acc").isNull(), "acc is not a JSON number"),
        (~absent["trips_avg"] & ~k["trips_avg"].isin(*_INT_TYPES), "trips_avg is not a JSON integer"),
        (k["trips_avg"].isin(*_INT_TYPES) & F.col("trips_avg").isNull(), "trips_avg is beyond INT range"),
    ]
    found = F.concat_ws("; ", *[F.when(c, F.lit(msg)) for c, msg in checks])
    cause = F.when(found != "", found)
    # The parsed fields and the cause leave through a second generator, so filters on any of
    # them (``valid``, a load range on ``event_ts``) stay above the projection that parsed
    # them instead of being pushed below it with the parse inlined into each condition.
    parsed = F.struct(*[F.col(n) for n in fields], cause.alias("cause"))
    df = df.select(*[F.col(f"`{c}`") for c in messages.columns], F.inline(F.array(parsed)))
    return df.withColumn("valid", F.col("cause").isNull())


def feature_rows(parsed: DataFrame) -> DataFrame:
    """Valid parsed messages as typed, renamed feature rows (with their message id)."""
    return parsed.where("valid").select(
        "kafka_partition", "msg_offset", "driver_id", "event_ts", "created_ts",
        *[F.col(src).alias(dst) for src, dst in PAYLOAD_RENAMES.items()],
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid messages with the payload as received and the cause."""
    return parsed.where(~F.col("valid")).select("kafka_partition", "msg_offset", "payload", "cause")
