"""Written layers: each table is written once under a run folder and read back,
which cuts lineage and lets a stopped run resume from its finished steps."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from starmart.session import path_exists as _fs_exists


class Store:
    """Parquet tables under one root folder.

    ``put`` writes a table unless a finished copy (one with Spark's success
    marker) is already there, then returns the written table.  Re-running a job
    on the same root therefore skips finished steps and redoes unfinished ones.
    """

    def __init__(self, spark: SparkSession, root: str, resume: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.resume = resume
        self.written: list[str] = []
        self.skipped: list[str] = []
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def finished(self, name: str) -> bool:
        return _fs_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def put(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if self.resume and self.finished(name):
            self.skipped.append(name)
            return self.get(name)
        writer = df.write.mode("overwrite").option("compression", "zstd")  # smaller than with Spark's default
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.written.append(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; appends to one table are serialised, since concurrent jobs
        committing into the same folder would disturb each other."""
        with self._lock_for(name):
            df.write.mode("append").parquet(self.path(name))

    def _lock_for(self, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(name, threading.Lock())

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.get(name) if _fs_exists(self.spark, self.path(name)) else None
