"""Values far outside what is usual for their group, from exact quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(26,8)"
GROUP = ["measure", "group_id"]


def measured_values(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct quantities by product and freight charges by shipper; NULL values are left out."""
    quantity = order_details.select(F.lit("quantity").alias("measure"), "batch_no", "order_id",
                                    F.col("product_id").alias("group_id"), F.col("quantity").cast("double").alias("value"))
    freight = order_headers.select(F.lit("freight").alias("measure"), "batch_no", "order_id",
                                   F.col("ship_via").alias("group_id"), F.col("freight").cast("double").alias("value"))
    return quantity.unionByName(freight).where("value IS NOT NULL AND NOT isnan(value)").distinct()


def placed_values(values: DataFrame) -> DataFrame:
    """Each different value of a group with its first and last place in the group's ascending order,
    and the group's size.

    Values are counted, then range partitioned by group and value, so that a large group is
    spread over tasks. Only one row per group and partition is needed to join their counts.
    """
    counted = values.groupBy(*GROUP, F.col("value").cast(EXACT).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [*GROUP, "value"]
    # Written down, since a partition must hold the same values in both steps below
    ranged = counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(*GROUP, "part").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*GROUP)
    parts = parts.select(F.col("measure").alias("m"), F.col("group_id").alias("g"), F.col("part").alias("p"),
                         (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before"),
                         F.sum("n").over(group).alias("size"))
    within = F.sum("n").over(Window.partitionBy(*GROUP, "part").orderBy("value"))
    placed = ranged.withColumn("within", within).join(
        parts, (F.col("part") == F.col("p")) & (F.col("measure") == F.col("m")) & F.col("group_id").eqNullSafe(F.col("g")))
    return placed.select(*order, (F.col("before") + F.col("within") - F.col("n") + 1).alias("first"),
                         (F.col("before") + F.col("within")).alias("last"), "size")


def usual_range(values: DataFrame, reach: int = 3) -> DataFrame:
    """low and high of each group: its quartiles, moved outwards by ``reach`` times their distance.

    The quartiles of n values lie at places 1 + (n - 1) / 4 and 1 + 3 (n - 1) / 4, linear
    between neighbours. Everything is computed on decimals, four times as large.
    """
    placed = placed_values(values)

    def quartile(k: int) -> F.Column:
        steps = k * (F.col("size") - 1)
        at = F.floor(steps / 4) + 1
        value = lambda place: F.max(F.when((F.col("first") <= place) & (place <= F.col("last")), F.col("value")))
        share = (F.first("size") - 1) * k % 4
        lower, upper = value(at), value(F.least(at + 1, F.col("size")))
        return (lower * 4 + (upper - lower) * share.cast("decimal(1,0)")).cast("decimal(30,8)")

    ranges = placed.groupBy(*GROUP).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    spread = (F.col("q3") - F.col("q1")) * reach
    return ranges.select(*GROUP, ((F.col("q1") - spread) / 4).cast(EXACT).alias("low"), ((F.col("q3") + spread) / 4).cast(EXACT).alias("high"))


def measure_outliers(values: DataFrame) -> DataFrame:
    """The values (measure, batch_no, order_id, group_id, value) outside their group's usual range.
    A value on a bound is usual."""
    ranges = usual_range(values).withColumnsRenamed({"measure": "m", "group_id": "g"})
    exact = F.col("value").cast(EXACT)
    return (values.join(ranges, (F.col("measure") == F.col("m")) & F.col("group_id").eqNullSafe(F.col("g")))
            .where((exact < F.col("low")) | (exact > F.col("high")))
            .select("measure", F.col("batch_no").cast("int"), "order_id", "group_id", "value",
                    F.col("low").cast("double"), F.col("high").cast("double")))
