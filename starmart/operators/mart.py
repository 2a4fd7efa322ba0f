"""The quality mart: run log, indicator log, entity metrics and the table catalogue.

All four are append-only tables keyed by run id; the current views (one row per
run, one row per catalogue entity) are aggregates over the appended rows, so a
rerun never rewrites history.
"""

from __future__ import annotations

import datetime as dt
import getpass
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_EVENT_SCHEMA = ("run_id string, process string, event string, at timestamp_ntz, "
                    "status string, comment string")
CATALOG_SCHEMA = ("entity string, description string, layer string, created_at timestamp_ntz, "
                  "created_by string, seq bigint")


def run_event(spark: SparkSession, run_id: str, process: str, event: str, at: dt.datetime,
              status: str, comment: str = "") -> DataFrame:
    return spark.createDataFrame([(run_id, process, event, at, status, comment)],
                                 RUN_EVENT_SCHEMA)


def run_log(events: DataFrame) -> DataFrame:
    """One row per run: start, end, duration, last status and comment."""
    started = F.min(F.when(F.col("event") == "start", F.col("at")))
    ended = F.max(F.when(F.col("event") == "end", F.col("at")))
    runs = events.groupBy("run_id").agg(
        F.first("process", ignorenulls=True).alias("process"),
        started.alias("started_at"), ended.alias("ended_at"),
        F.max_by("status", F.struct(F.col("at"), (F.col("event") == "end"))).alias("status"),
        F.max_by("comment", F.struct(F.col("at"), (F.col("event") == "end"))).alias("comment"))
    return runs.select("run_id", "process", "started_at", "ended_at", "status", "comment",
                       F.when(F.col("ended_at").isNotNull(),
                              F.timestamp_diff("MILLISECOND", F.col("started_at"),
                                               F.col("ended_at")) / F.lit(1000.0))
                       .alias("duration_s"))


def indicator_rows(checks: DataFrame, run_id: str, stage: str) -> DataFrame:
    """Check results tagged with their run and stage, severity kept."""
    return checks.select(F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), "check",
                         "entity", "status", "severity", "failed_rows", "total_rows", "value",
                         "details")


def metric_rows(metrics: DataFrame, run_id: str) -> DataFrame:
    """(entity, metric, value) rows tagged with the run id."""
    return metrics.select(F.lit(run_id).alias("run_id"), "entity", "metric",
                          F.col("value").cast("double").alias("value"))


def row_count_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("double").alias("value"))
             .select(F.lit(name).alias("entity"), F.lit("rows").alias("metric"), "value")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registrations(spark: SparkSession, entries: Sequence[tuple[str, str, str]],
                  at: dt.datetime, seq_start: int = 0, user: str | None = None) -> DataFrame:
    """Catalogue registrations (entity, description, layer) made at one time."""
    who = user or getpass.getuser()
    rows = [(e, d, layer, at, who, seq_start + i) for i, (e, d, layer) in enumerate(entries)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def catalog_view(registrations_log: DataFrame) -> DataFrame:
    """One row per entity: its last registration (latest time, then latest sequence)."""
    latest = F.row_number().over(Window.partitionBy("entity").orderBy(
        F.col("created_at").desc(), F.col("seq").desc()))
    return (registrations_log.withColumn("_r", latest).filter(F.col("_r") == 1)
            .select("entity", "description", "layer", "created_at", "created_by"))


def layer_census(tables: Mapping[tuple[str, str], DataFrame | None],
                 fact_tables: Sequence[str] = ("fact_sales",)) -> DataFrame:
    """Rows per table and layer: a missing table fails, an empty one warns, an empty
    fact table fails.  Adds one total row per layer."""
    spark = None
    parts = []
    missing = []
    for (layer, name), df in tables.items():
        if df is None:
            missing.append((layer, name))
            continue
        spark = df.sparkSession
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                             F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if missing:
        out = out.unionByName(spark.createDataFrame(
            [(layer, name, None) for layer, name in missing],
            "layer string, table_name string, rows bigint"))
    status = (F.when(F.col("rows").isNull(), "FAIL")
              .when((F.col("rows") == 0) & F.col("table_name").isin(list(fact_tables)), "FAIL")
              .when(F.col("rows") == 0, "WARNING").otherwise("PASS"))
    per_table = out.withColumn("status", status)
    per_layer = per_table.groupBy("layer").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.when(F.count_if(F.col("status") == "FAIL") > 0, "FAIL")
        .when(F.count_if(F.col("status") == "WARNING") > 0, "WARNING").otherwise("PASS")
        .alias("status")).withColumn("table_name", F.lit("*"))
    return per_table.unionByName(per_layer)
