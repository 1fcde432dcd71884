"""Range and membership joins between spines, requests and feature histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions.timestamps import MICROS_PER_SECOND


def interval_join(
    spine: DataFrame,
    features: DataFrame,
    *,
    join_keys: Sequence[str],
    spine_ts: str,
    feature_ts: str,
    ttl_seconds: int,
    spine_columns: Sequence[str],
    feature_columns: Sequence[str],
) -> DataFrame:
    """Inner join: every feature row with equal keys and ``t - ttl <= ts <= t``.

    Repeated rows on either side multiply; null keys or times never match. Both sides are
    bucketed by time with bucket width equal to the TTL, a spine row also joining the bucket
    before, so each equi-join group holds one TTL window of one key: a hot key's history is
    split over many tasks and the pairs compared stay proportional to the output.

    Feature rows lead a merge join, so all matches of one stand together, next to those of the
    same key and window. Most of the output then repeats from row to row and takes little space
    in columnar files.
    """
    join_keys = list(join_keys)
    width = int(ttl_seconds) * MICROS_PER_SECOND
    ttl_us = F.lit(int(ttl_seconds) * MICROS_PER_SECOND)
    s = spine.select(*spine_columns, *[F.col(k).alias(f"__s_{k}") for k in join_keys if k not in spine_columns],
                     F.col(spine_ts).alias("__st"))
    s = s.where(F.col("__st").isNotNull()).withColumn("__b0", F.floor(F.unix_micros("__st") / F.lit(width)))
    s = s.withColumn("__b", F.explode(F.array("__b0", F.col("__b0") - 1))).drop("__b0")
    f = features.select(*[F.col(k).alias(f"__f_{k}") for k in join_keys], F.col(feature_ts).alias("__ft"),
                        *[F.col(c).alias(f"__v_{c}") for c in feature_columns])
    f = f.where(F.col("__ft").isNotNull()).withColumn("__b", F.floor(F.unix_micros("__ft") / F.lit(width)))
    def skey(k: str) -> str:
        return k if k in spine_columns else f"__s_{k}"
    cond = [F.col(skey(k)) == F.col(f"__f_{k}") for k in join_keys]
    cond += [s["__b"] == f["__b"], F.unix_micros("__ft") >= F.unix_micros("__st") - ttl_us, F.col("__ft") <= F.col("__st")]
    joined = f.hint("merge").join(s, on=cond, how="inner")
    return joined.select(*spine_columns, *[F.col(f"__v_{c}").alias(c) for c in feature_columns])


def restrict_to_entities(source: DataFrame, entities: DataFrame, keys: Sequence[str],
                         entity_keys: Sequence[str] | None = None) -> DataFrame:
    """Source rows whose key appears among the entities, each source row once.

    A semi join on the distinct non-null entity keys: requesting a key many times does not
    repeat its rows. Distinct keys are pre-aggregated before the shuffle.
    """
    keys = list(keys)
    entity_keys = list(entity_keys) if entity_keys else keys
    ents = entities.select(*[F.col(e).alias(k) for e, k in zip(entity_keys, keys)])
    for k in keys:
        ents = ents.where(F.col(k).isNotNull())
    return source.join(ents.distinct(), on=keys, how="left_semi")
