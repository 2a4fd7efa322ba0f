"""Stable surrogate keys and per-key row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_col(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def assign_surrogate_keys(df: DataFrame, order_cols: Sequence[str], key_col: str,
                          start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start``) in ``order_cols`` order, NULLs first.

    The rows are range partitioned on the order columns and checkpointed, so the
    partition layout is fixed; each partition's row count gives its offset (a
    table with one row per partition), and rows are numbered inside their own
    partition.  No step holds more than one range partition in a task, and the
    keys do not depend on the input's partitioning or row order as long as the
    order columns identify a row.  ``start`` may be a one-value column, such as
    the highest existing key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [_sort_col(c) for c in order_cols]
    ranged = (df.repartitionByRange(n, *ordering)
              .sortWithinPartitions(*ordering)
              .withColumn("_sk_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_rows"))
    offsets = counts.select(
        "_sk_part",
        F.coalesce(F.sum("_sk_rows").over(
            Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_sk_offset"))
    within = F.row_number().over(Window.partitionBy("_sk_part").orderBy(*ordering))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_sk_part")
            .withColumn(key_col, (base + F.col("_sk_offset") + within).cast("bigint"))
            .drop("_sk_part", "_sk_offset"))


def greatest_per_key(df: DataFrame, key_cols: Sequence[str],
                     order_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: exact repeats count once, and among differing rows the
    greatest wins, comparing ``order_cols`` (default: all columns in table order)
    with NULL lowest.

    A ``max`` over a struct is partially aggregated before the shuffle, so a key
    holding a large share of the rows costs no more than any other.
    """
    cols = df.columns
    order = list(order_cols) if order_cols else cols
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    return (df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key_cols])
            .agg(F.max(packed).alias("_best"))
            .select(*[F.col(f"_best.{c}").alias(c) for c in cols]))


KEY_BITS = 1 << 26


def mark_near(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with ``_near``: false if none of the others has their keys.

    Each key of the others sets one of 2^26 bits, so what is broadcast stays under about a million
    numbers. Keys that share a bit by chance are near as well; a join by key sorts them out.
    """
    position = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    words = (others.select(position.alias("_position"))
             .select(F.shiftright("_position", 6).alias("_word"),
                     F.expr("shiftleft(1L, cast(_position & 63 AS INT))").alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    near = F.getbit("_bits", position.bitwiseAND(63).cast("int")) == 1
    return (rows.withColumn("_word", F.shiftright(position, 6)).join(F.broadcast(words), "_word", "left")
            .withColumn("_near", F.coalesce(near, F.lit(False))).drop("_word", "_bits"))


def only_near(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys the others may have, so that a join by key shuffles few besides those it finds."""
    return mark_near(rows, others, keys).where("_near").drop("_near")


def rank_within(df: DataFrame, group_cols: Sequence[str], order_col: str, rank_col: str,
                descending: bool = True, partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` of ``order_col`` within each group (ties share a rank, gaps
    follow), computed without putting a whole group into one task.

    Distinct (group, value) pairs with their multiplicity are range partitioned on
    (group, value) and checkpointed.  A pair's rank is 1 plus the rows of its group
    that sort before it: those in earlier range partitions (a small table of
    per-partition group totals) plus those earlier in its own partition.  The rank
    is joined back on (group, value).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    ordering = [F.col(c).asc_nulls_first() for c in group_cols] + [value]
    counts = df.groupBy(*group_cols, order_col).agg(F.count(F.lit(1)).alias("_rk_n"))
    ranged = (counts.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering)
              .withColumn("_rk_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_rk_part", *group_cols).agg(F.sum("_rk_n").alias("_rk_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_rk_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_rk_part", *group_cols,
                            F.coalesce(F.sum("_rk_tot").over(before), F.lit(0)).alias("_rk_off"))
    inside = Window.partitionBy("_rk_part", *group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (ranged.join(offsets, ["_rk_part", *group_cols])
              .select(*group_cols, order_col,
                      (F.lit(1) + F.col("_rk_off")
                       + F.coalesce(F.sum("_rk_n").over(inside), F.lit(0))).cast("int").alias(rank_col)))
    keys = list(group_cols) + [order_col]
    joined = df.join(ranked.select(*[F.col(c).alias(f"_rk_{c}") for c in keys], rank_col),
                     [F.col(c).eqNullSafe(F.col(f"_rk_{c}")) for c in keys])
    return joined.drop(*[f"_rk_{c}" for c in keys])
