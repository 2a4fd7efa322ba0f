"""What the columns of the delivered tables hold, in numbers.

Each batch of a table is read once and leaves one row of mergeable summaries per column. A
profile of several batches merges these, so a new batch doesn't make old ones be read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from starmart.operators.quality import union_all
from starmart.plans.parallel import in_parallel

HLL_BITS = 14  # distinct counts are within about 1 %
KLL_SIZE = 2000  # ranks are within about 0.2 %
NUMBERS = ("min_number", "max_number", "mean_number", "median_estimate")
SUMMARY = {"rows": "bigint", "nulls": "bigint", "distinct": "binary", "quantiles": "binary", "min_number": "double",
           "max_number": "double", "sum_number": "double", "min_text": "string", "max_text": "string", "max_length": "int"}


def summaries(field: StructField) -> dict[str, Column]:
    """The aggregates of one column that suit its type."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    # Sketches pass over empty strings, hence the letter in front
    found = {"rows": F.count(F.lit(1)), "nulls": F.count_if(value.isNull()),
             "distinct": F.hll_sketch_agg(F.concat(F.lit("v"), F.hex(value) if kind.typeName() == "binary" else
                                                   value.cast("string")), F.lit(HLL_BITS))}
    if isinstance(kind, NumericType):
        number = value.cast("double") + 0.0
        found |= {"quantiles": F.kll_sketch_agg_double(number, F.lit(KLL_SIZE)), "min_number": F.min(number),
                  "max_number": F.max(number), "sum_number": F.sum(number)}
    elif isinstance(kind, StringType):
        found |= {"min_text": F.min(value), "max_text": F.max(value), "max_length": F.max(F.length(value))}
    return found


def summarise(df: DataFrame, table: str, batch_no: int | None) -> DataFrame:
    """One row per column of ``df``, from a single aggregate over all of it."""
    fields = [f for f in df.schema if f.name != "batch_no"]
    computed = {(k, name): column for k, f in enumerate(fields) for name, column in summaries(f).items()}
    row = df.agg(*(column.alias(f"{k}_{name}") for (k, name), column in computed.items()))
    return row.select(F.inline(F.array(*(F.struct(
        F.lit(table).alias("table_name"), F.lit(batch_no).cast("int").alias("batch_no"), F.lit(f.name).alias("column_name"),
        *((F.col(f"{k}_{name}") if (k, name) in computed else F.lit(None)).cast(kind).alias(name) for name, kind in SUMMARY.items()))
        for k, f in enumerate(fields)))))


def batches_of(tables: Mapping[str, DataFrame]) -> Iterator[tuple[str, int | None, DataFrame]]:
    """Every table, or every batch of it. The batch numbers are few and only they are collected."""
    for name, df in tables.items():
        if "batch_no" in df.columns:
            for (batch_no,) in sorted(df.select("batch_no").distinct().collect()):
                yield name, batch_no, df.where(F.col("batch_no") == batch_no)
        else:
            yield name, None, df


def summarise_tables(tables: Mapping[str, DataFrame], store) -> DataFrame:
    """The summaries of all tables, each batch written once under ``profile/`` in ``store``."""
    parts = in_parallel({f"{name}-{batch_no}": lambda n=name, b=batch_no, df=df: store.put(f"profile/{n}/{b}", summarise(df, n, b))
                         for name, batch_no, df in batches_of(tables)})
    return union_all(list(parts.values()))


def column_profile(found: DataFrame, by: tuple[str, ...] = ("table_name", "batch_no", "column_name")) -> DataFrame:
    """Merges summaries and reads the figures from them; leave batch_no out of ``by`` for whole tables.
    Figures that don't suit a column's type are NULL, as are most for one that holds only NULLs."""
    merged = found.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_estimate"),
        F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"),
        (F.sum("sum_number") / (F.sum("rows") - F.sum("nulls"))).alias("mean_number"),
        F.kll_merge_agg_double("quantiles", F.lit(KLL_SIZE)).alias("quantiles"),
        F.min("min_text").alias("min_text"), F.max("max_text").alias("max_text"), F.max("max_length").alias("max_length"))
    median = F.when(F.col("min_number").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5)))
    return merged.withColumn("median_estimate", median).select(
        *by, "rows", "nulls", "distinct_estimate", *NUMBERS, "min_text", "max_text", "max_length")


def profile_metrics(profile: DataFrame) -> DataFrame:
    """The numeric figures as (entity, metric, value)."""
    names = ["rows", "nulls", "distinct_estimate", *NUMBERS, "max_length"]
    values = profile.select(F.concat_ws(".", "table_name", F.concat(F.lit("batch_"), "batch_no"), "column_name").alias("entity"),
                            *(F.col(n).cast("double").alias(n) for n in names))
    return values.unpivot("entity", names, "metric", "value").where("value IS NOT NULL")
