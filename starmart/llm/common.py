"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_workspace


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder on the cluster's shared storage and read back.

    This cuts lineage: a lost executor costs only the tasks that follow, and a
    column made by ``monotonically_increasing_id`` keeps its values.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unit_hash(*columns, seed: int = 0):
    """A repeatable number in [0, 1) for each row, from the columns' values."""
    return (F.xxhash64(*columns, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))


def packed_row(df: DataFrame) -> Column:
    """All columns as one, ``row``, so that none can clash with those an operator adds."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")


def unpacked(df: DataFrame, columns: list[str], made: list[str]) -> DataFrame:
    """Gives ``row`` its columns back, in their order. Those in ``made`` come from the column
    ``made``, in their old place or at the end."""
    old = [F.col("made")[c].alias(c) if c in made else F.col("row")[c].alias(c) for c in columns]
    return df.select(*old, *(F.col("made")[c].alias(c) for c in made if c not in columns))


def with_fields(df: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of the struct ``made`` as columns; they replace any of their names.

    A Python function in ``made`` should be declared nondeterministic. Otherwise a filter on
    its result makes Spark call it twice for each row.
    """
    return unpacked(df.select(packed_row(df), made.alias("made")), df.columns, names)
