"""Order lines meet their order headers while both stream in.

Both streams deliver in ``batch_no`` order, and either may run ahead. What arrives is received into
a table first, where lines wait. A batch is complete once both streams have shown a later one; each
run then joins the lines that the newly complete batches decide with the headers received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.money import line_amount
from starmart.operators.keys import greatest_per_key
from starmart.session import path_exists
from starmart.streaming.delta_stream import StreamLayout, drain, received_rows

PROGRESS = "epoch bigint, complete int"


def headers_by_order(order_headers: DataFrame) -> DataFrame:
    """Per order, the greatest header of each batch that delivered it.

    Rows compare column by column in table order, so the columns after the last one shown don't
    matter and are left out before the shuffle.
    """
    shown = ("customer_id", "order_date")
    compared = order_headers.columns[:max(map(order_headers.columns.index, shown)) + 1]
    rows = order_headers.select(*dict.fromkeys(["batch_no", "order_id", *compared])).repartition("order_id")
    greatest = greatest_per_key(rows, ["order_id", "batch_no"], [c for c in compared if c != "batch_no"])
    return greatest.groupBy("order_id").agg(F.collect_list(F.struct(F.col("batch_no").cast("int").alias("batch_no"), *shown)).alias("headers"))


def match_lines(order_details: DataFrame, order_headers: DataFrame, before: int, complete: int) -> DataFrame:
    """One row per batch, order and product that can be decided now that all batches up to
    ``complete`` are in, and couldn't when only those up to ``before`` were.

    A line takes its order's header from its own batch, else from the latest earlier one, else from
    the next; without any it is ``expired``. Of several rows for one line, or several headers of an
    order in one batch, the greatest stands, so the order of arrival doesn't matter.
    """
    waiting = order_details.where(F.col("order_id").isNotNull() & F.col("batch_no").between(before, complete))
    lines = greatest_per_key(waiting.repartition("order_id"), ["order_id", "batch_no", "product_id"],
                             ["quantity", "unit_price", "discount"])
    known = headers_by_order(order_headers.where(F.col("order_id").isNotNull() & (F.col("batch_no") <= complete)))
    earlier = F.array_max(F.filter("headers", lambda h: h["batch_no"] <= F.col("batch_no")))
    following = F.array_max(F.filter("headers", lambda h: h["batch_no"] == F.col("batch_no") + 1))
    decided_by = F.col("batch_no") + F.when(F.col("earlier").isNull(), 1).otherwise(0)
    return (lines.join(known, "order_id", "left").withColumn("earlier", earlier)
            .where((decided_by > before) & (decided_by <= complete))
            .withColumn("header", F.coalesce("earlier", following))
            .select(F.col("batch_no").cast("int").alias("batch_no"), "order_id", "product_id",
                    F.when(F.col("header").isNull(), "expired").otherwise("matched").alias("outcome"),
                    F.col("header.batch_no").alias("header_batch"), "header.customer_id",
                    F.to_date(parse_text_timestamp(F.col("header.order_date"))).alias("order_date"),
                    line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).cast("double").alias("amount")))


def end_of_delivery(table: DataFrame, last_batch: int) -> DataFrame:
    """A row that tells a stream that no batch after ``last_batch`` is to come, so that nothing waits for one."""
    values = [F.lit(last_batch + 2 if f.name == "batch_no" else None).cast(f.dataType).alias(f.name) for f in table.schema]
    return table.sparkSession.range(1).select(*values)


def run_waiting_room(spark: SparkSession, order_details: DataFrame, order_headers: DataFrame, root: str) -> None:
    """Takes in what has arrived and adds the decided lines under ``root``/lines, expired ones under
    ``root``/rejects as well. Run again, it goes on where it stopped: progress is recorded last, and
    a run that was stopped before that is repeated into its own folder."""
    layout = StreamLayout(root)
    streams = {"order_details": order_details, "order_headers": order_headers}
    drain(streams, layout)
    received = {name: received_rows(spark, layout, name, stream.schema) for name, stream in streams.items()}
    newest = [rows.agg(F.max("batch_no")).first()[0] for rows in received.values()]
    epoch, before = 0, -1
    if path_exists(spark, f"{root}/progress"):
        epoch, before = spark.read.parquet(f"{root}/progress").agg(F.max("epoch") + 1, F.max("complete")).first()
    if None in newest or min(newest) - 1 <= before:
        return
    complete = min(newest) - 1
    match_lines(received["order_details"], received["order_headers"], before, complete).write.mode("overwrite").parquet(
        f"{root}/lines/epoch={epoch}")
    written = spark.read.parquet(f"{root}/lines/epoch={epoch}")
    written.where("outcome = 'expired'").write.mode("overwrite").parquet(f"{root}/rejects/epoch={epoch}")
    spark.createDataFrame([(epoch, complete)], PROGRESS).write.mode("append").parquet(f"{root}/progress")
