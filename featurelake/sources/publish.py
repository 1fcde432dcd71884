"""Publishing encoded feature rows to a message topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.encoding import entity_key_bytes


def topic_records(df: DataFrame, topic: str, keys: Sequence[tuple[str, str]], value_columns: Sequence[str]) -> DataFrame:
    """``(topic, key, value)`` records: entity-key bytes and the row as JSON bytes."""
    key = entity_key_bytes([(k, F.col(k), vt) for k, vt in keys])
    value = F.encode(F.to_json(F.struct(*[F.col(c) for c in value_columns])), "UTF-8")
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def publish(records: DataFrame, *, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Send records to a Kafka topic, or, without a broker, append them to a Parquet folder.

    The Kafka sink needs Spark's Kafka connector on the classpath.
    """
    if bootstrap_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif path:
        records.write.mode("append").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")
