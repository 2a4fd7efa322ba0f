"""Access to the raw delivered tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.specs import RAW_TABLES


class Tables(Mapping):
    """A name -> DataFrame mapping with a few conveniences.

    Tables are read lazily from ``<root>/<name>.parquet``; a mapping built in
    memory (for tests) works the same way.
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(merged)


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> Tables:
    """Lazily read each named table from ``<root>/<name>.parquet``."""
    return Tables({name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in names})


def read_what_exists(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> tuple[Tables, dict[str, str]]:
    """The tables that can be opened, and an error for each of the others."""
    found, errors = {}, {}
    for name in names:
        try:
            found |= read_tables(spark, root, [name])
        except Exception as error:
            errors[name] = f"{type(error).__name__}: {error}"[:300]
    return Tables(found), errors


def batch_rows(df: DataFrame, batch_no: int, keep_batch: bool = False) -> DataFrame:
    """Rows of one delivery batch; the filter reaches the Parquet scan."""
    out = df.filter(F.col("batch_no") == F.lit(batch_no))
    return out if keep_batch else out.drop("batch_no")


def delta_rows(df: DataFrame, batches: Iterable[int] = (2, 3)) -> DataFrame:
    return df.filter(F.col("batch_no").isin(list(batches)))


def first_batch_view(raw: Mapping[str, DataFrame], batch_no: int = 1) -> Tables:
    """Batch ``batch_no`` of the batched tables plus the whole master tables."""
    frames = {}
    for name, df in raw.items():
        frames[name] = batch_rows(df, batch_no) if "batch_no" in df.columns else df
    return Tables(frames)
