"""Serving snapshots: one row per key, kept in buckets of Parquet files.

A snapshot's rows are dealt into buckets by a hash of their keys. Every write makes new files
for the buckets it changes and then publishes a commit marker that lists the current files of
all buckets, so that a batch of few keys costs little in a large snapshot. Readers take the
newest marker; a crash before the commit leaves the previous version current.

A commit names the version it was computed from. If another writer has committed meanwhile,
merges and removals start again from that writer's version, and plain writes fail.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.commits import CommitMarkers, child_folders, delete_folder
from featurelake.functions.timestamps import ts_lit
from featurelake.operators.latest import latest_per_key

SNAPSHOT_COLUMNS = ("event_ts", "created_ts")


def upsert(old: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New keys insert; existing keys are overwritten by the batch row, even an older one."""
    keys = list(keys)
    return old.join(batch.select(*keys), on=keys, how="left_anti").unionByName(batch.select(*old.columns))


def newer_wins(old: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge keeping, per key, the row with the greatest ``(event_ts, created_ts)``."""
    both = old.unionByName(batch.select(*old.columns))
    return latest_per_key(both, keys, "event_ts", "created_ts", columns=[c for c in old.columns if c not in keys]).select(*old.columns)


def expire(snapshot: DataFrame, as_of: datetime | str, max_age_seconds: int, event_ts: str = "event_ts") -> DataFrame:
    """Rows with ``event_ts >= as_of - max_age`` (inclusive); older rows are evicted."""
    return snapshot.where(~expired(as_of, max_age_seconds, event_ts))


def expired(as_of: datetime | str, max_age_seconds: int, event_ts: str = "event_ts") -> Column:
    """Holds for rows older than ``as_of - max_age``, and for those without an event time."""
    bound = F.unix_micros(ts_lit(as_of)) - F.lit(int(max_age_seconds) * 1_000_000)
    return F.coalesce(F.unix_micros(F.col(event_ts)) < bound, F.lit(True))


def differences(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All keys of two snapshots with the left one's times, and ``same``: whether both have the
    key with equal values throughout. Nulls equal each other, and so do NaNs."""
    rest = [c for c in left.columns if c not in keys]
    a, b = (df.select(*keys, F.struct(*rest).alias(side)) for df, side in ((left, "left_row"), (right, "right_row")))
    both = a.join(b, list(keys), "full")
    same = F.col("left_row").isNotNull() & F.col("right_row").isNotNull() & F.col("left_row").eqNullSafe(F.col("right_row"))
    return both.select(*keys, *[F.col(f"left_row.{c}").alias(c) for c in SNAPSHOT_COLUMNS], same.alias("same"))


#: Times a merge or removal starts again because other writers were faster.
ATTEMPTS = 20
#: The column that deals rows into buckets; files don't hold it.
BUCKET = "snapshot_bucket"


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed since the version that this write was computed from."""


@dataclass(frozen=True)
class Version:
    """What a commit marker tells: how rows are dealt, the current files, and for each stream
    the last batch that was merged."""

    number: int
    keys: list[str]
    buckets: int
    columns: dict
    files: dict[str, str] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(self.columns)


class SnapshotStore:
    """Snapshots of any number of views under one root folder.

    ``buckets`` holds for snapshots that this store creates; later writers keep to what they
    find. A merge takes one task per bucket it changes, so a bucket should fit in one: about a
    million rows each.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._written: list[tuple[str, str]] = []  # view and folder of every write of this object

    def _markers(self, view_name: str) -> CommitMarkers:
        return CommitMarkers(self.spark, f"{self.root}/_commits/{view_name}")

    def current(self, view_name: str) -> Version | None:
        """The newest committed version, or None."""
        markers = self._markers(view_name)
        names = markers.names()
        return Version(**json.loads(markers.read(names[-1]))) if names else None

    def read(self, view_name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The rows of the newest version. Without one: no rows of ``schema``, or None."""
        version = self.current(view_name)
        if version is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self._rows(version)

    def _rows(self, version: Version, buckets: Sequence[str] | None = None) -> DataFrame:
        paths = [path for b, path in version.files.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _store(self, view_name: str, rows: DataFrame, version: Version) -> dict[str, str]:
        """Write rows into a new folder, a subfolder per bucket; returns these by bucket."""
        path = f"{self.root}/{view_name}/v{version.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in version.schema])
        dealt = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*version.keys), F.lit(version.buckets)))
        self._written.append((view_name, path))
        dealt.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        return {name.partition("=")[2]: f"{path}/{name}" for name in child_folders(self.spark, path) if name.startswith(BUCKET)}

    def _commit(self, view_name: str, version: Version) -> None:
        if not self._markers(view_name).publish(f"v{version.number:012d}", json.dumps(asdict(version))):
            raise ConcurrentWriteError(f"{view_name}: version {version.number} was committed by another writer")

    def _retried(self, attempt: Callable[[], None]) -> None:
        for left in reversed(range(ATTEMPTS)):
            try:
                return attempt()
            except ConcurrentWriteError:
                if not left:
                    raise

    def write(self, view_name: str, df: DataFrame, keys: Sequence[str], replaces: int = 0) -> None:
        """Store ``df`` as the whole snapshot, in place of version ``replaces``.

        That is the number of the version from which ``df`` was computed, or 0 if the view has no
        snapshot yet. Fails if another version is the newest by then.
        """
        old = self.current(view_name)
        if (old.number if old else 0) != replaces:
            raise ConcurrentWriteError(f"{view_name}: version {old.number if old else 0} is current, not {replaces}")
        new = Version(replaces, list(keys), self.buckets, df.schema.jsonValue(), streams=old.streams if old else {})
        self._commit(view_name, replace(new, number=replaces + 1, files=self._store(view_name, df, new)))

    def upsert(self, view_name: str, batch: DataFrame, keys: Sequence[str], newer_only: bool = False,
               stream: tuple[str, int] | None = None) -> DataFrame:
        """Merge a batch of latest rows into the view's snapshot and return the result.

        Only the buckets of the batch's keys get new files. ``newer_only`` keeps an existing row
        when it is newer than the batch row. ``stream`` names the stream and its batch id: a
        batch merged before is not merged again, whatever else has been written since.
        """
        merge = newer_wins if newer_only else upsert
        stored: dict[int, dict[str, str]] = {}  # the batch's own files, by number of buckets

        def attempt() -> None:
            base = self.current(view_name) or Version(0, list(keys), self.buckets, batch.schema.jsonValue())
            if stream and base.streams.get(stream[0], -1) >= stream[1]:
                return
            if base.buckets not in stored:
                stored[base.buckets] = self._store(view_name, batch, base)
            files = stored[base.buckets]
            if both := [b for b in files if b in base.files]:
                added = self._rows(replace(base, files=files), both)
                files = files | self._store(view_name, merge(self._rows(base, both), added, base.keys), base)
            streams = base.streams | dict([stream] if stream else [])
            self._commit(view_name, replace(base, number=base.number + 1, files=base.files | files, streams=streams))

        self._retried(attempt)
        return self.read(view_name)

    def remove(self, view_name: str, gone: Column) -> DataFrame:
        """Remove the rows for which ``gone`` holds and return what is left.

        Only buckets with such rows get new files. Rows that other writers commit meanwhile are
        looked at, too, and stay if they should.
        """
        return self._removed(view_name, lambda rows: rows.where(gone), lambda rows: rows.where(~F.coalesce(gone, F.lit(False))))

    def remove_keys(self, view_name: str, gone: DataFrame) -> DataFrame:
        """Remove the rows that agree with a row of ``gone`` in all its columns, such as a part of
        the key, and return what is left. Otherwise as :meth:`remove`."""
        on = gone.columns
        return self._removed(view_name, lambda rows: rows.join(gone, on, "left_semi"), lambda rows: rows.join(gone, on, "left_anti"))

    def _removed(self, view_name: str, gone: Callable[[DataFrame], DataFrame], kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
        def attempt() -> None:
            base = self.current(view_name)
            if base is None:
                return
            bucket = F.pmod(F.xxhash64(*base.keys), F.lit(base.buckets)).cast("string")
            hit = {r[0] for r in gone(self._rows(base)).select(bucket).distinct().collect()}
            if hit:
                new = self._store(view_name, kept(self._rows(base, hit)), base)
                files = {b: path for b, path in base.files.items() if b not in hit} | new
                self._commit(view_name, replace(base, number=base.number + 1, files=files))

        self._retried(attempt)
        return self.read(view_name)

    def delete_outdated(self, view_name: str) -> None:
        """Delete the files of earlier versions that this object has written.

        Whoever still reads such a version fails. Files of other writers stay.
        """
        version = self.current(view_name)
        current = set(version.files.values()) if version else set()
        for view, path in self._written:
            for folder in [f"{path}/{name}" for name in child_folders(self.spark, path)] if view == view_name else []:
                if folder not in current:
                    delete_folder(self.spark, folder)
