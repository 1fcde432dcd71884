"""Commit markers: tiny files naming the data folder a writer has finished.

A writer first writes its data folder, then publishes a marker ``<folder>/<name>`` holding the
data path. The marker is written under a temporary name and renamed into place, so readers
see either no marker or a complete one. Markers are read and listed through the Hadoop
FileSystem API of the session, on any file system Spark can write to, without running a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all its files. Only for folders that the caller has written itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class CommitMarkers:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Names of the published markers, sorted."""
        p = self._path(self.folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p)
                      if not s.getPath().getName().startswith("."))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.folder}/{name}"))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(f"{self.folder}/{name}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""
        finally:
            stream.close()

    def publish(self, name: str, value: str) -> bool:
        """Publish a marker; returns False when one of that name already exists."""
        final = self._path(f"{self.folder}/{name}")
        if self._fs.exists(final):
            return False
        tmp = self._path(f"{self.folder}/.{name}.{uuid.uuid4().hex[:8]}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(value.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)  # our own temporary marker from this call
            return False
        return True
