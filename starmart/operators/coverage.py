"""What is covered and what is left out: sales territories, and delivered sales value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import line_amount
from starmart.functions.text import key_text
from starmart.operators.integrity import territory_bridge_filter
from starmart.operators.keys import greatest_per_key


def uncovered_territories(territories: DataFrame, bridge: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Per region: its territories, and how many and which of them no accepted employee covers."""
    covered = (territory_bridge_filter(bridge, accepted_employees, territories)
               .select("territory_id").distinct().withColumn("covered", F.lit(True)))
    free = F.when(F.col("covered").isNull(), F.col("territory_id"))
    return (territories.join(covered, "territory_id", "left").groupBy("region_id", "region_description")
            .agg(F.count("territory_id").alias("territories"), F.count(free).alias("uncovered"),
                 F.array_join(F.sort_array(F.collect_list(free)), ",").alias("uncovered_ids")))


def revenue_reconciliation(order_details: DataFrame, facts: DataFrame, first_rejects: DataFrame,
                           delta_rejects: DataFrame) -> DataFrame:
    """Delivered value by batch and outcome: loaded, or the reason why a line was left out.

    The last delivered line of each order and product counts. Sums are exact.
    """
    key = ["order_id", "product_id"]
    lines = greatest_per_key(order_details, key, ["batch_no", "quantity", "unit_price", "discount"]).select(
        *key, F.col("batch_no").cast("int").alias("batch_no"), key_text(*key).alias("row_key"),
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("delivered"))
    reasons = (first_rejects.where("table_name = 'order_details'").select(F.lit(1).alias("batch_no"), "row_key", "reason")
               .unionByName(delta_rejects.select("batch_no", key_text(*key).alias("row_key"), "reason"))
               .groupBy("batch_no", "row_key").agg(F.min("reason").alias("reason")))
    loaded = facts.select(*key, F.lit("loaded").alias("loaded"), F.col("amount").alias("fact_amount"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("double")
    return (lines.join(loaded, key, "left").join(reasons, ["batch_no", "row_key"], "left")
            .groupBy("batch_no", F.coalesce("loaded", "reason", F.lit("unexplained")).alias("outcome"))
            .agg(F.count("*").alias("lines"), total("delivered").alias("delivered_amount"),
                 total("fact_amount").alias("loaded_amount")))
