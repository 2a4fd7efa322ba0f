"""The integrity layer: accept or reject delivered rows by key, required-column and
reference rules, and recode country spellings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.geo import standardize_country
from starmart.functions.text import key_text
from starmart.operators.keys import mark_near
from starmart.plans.parallel import in_parallel
from starmart.sources.raw import Tables
from starmart.specs import COUNTRY_COLUMNS, INTEGRITY_SPECS, TableSpec

LARGE_TABLES = ("order_headers", "order_details")  # those that grow with every sale

REJECT_COLUMNS = "table_name string, row_key string, reason string, rows bigint"


def manager_reference_cleanup(employees: DataFrame) -> DataFrame:
    """Clear reports_to values that name no employee; ``cleared`` marks removed values.

    References are judged against the input rows (an employee may report to itself).
    """
    known = employees.select(F.col("employee_id").alias("_mgr_id")).distinct()
    joined = employees.join(known, employees["reports_to"] == known["_mgr_id"], "left")
    dangling = F.col("reports_to").isNotNull() & F.col("_mgr_id").isNull()
    return (joined
            .withColumn("cleared", dangling)
            .withColumn("reports_to", F.when(~dangling, F.col("reports_to")))
            .drop("_mgr_id"))


def territory_bridge_filter(bridge: DataFrame, employees: DataFrame,
                            territories: DataFrame) -> DataFrame:
    """Distinct employee-territory pairs whose employee and territory both exist."""
    return (bridge.select("employee_id", "territory_id").distinct()
            .join(employees.select("employee_id"), "employee_id", "left_semi")
            .join(territories.select("territory_id"), "territory_id", "left_semi")
            .select("employee_id", "territory_id"))


@dataclass
class IntegrityResult:
    accepted: Tables
    rejects: DataFrame
    employees_cleaned: DataFrame


def _suspects(spec: TableSpec, df: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with ``_near``: false where the key is surely in no other row and all parents are surely accepted."""
    repeated = df.groupBy(*spec.key).count().where("count > 1")
    marked = mark_near(df, repeated, spec.key).withColumnRenamed("_near", "_suspect")
    for ref in spec.references:
        orphans = (df.select(ref.column).where(F.col(ref.column).isNotNull()).distinct()
                   .join(accepted[ref.parent].select(F.col(ref.parent_column).alias(ref.column)), ref.column, "left_anti"))
        marked = (mark_near(marked, orphans, [ref.column]).withColumn("_suspect", F.col("_suspect") | F.col("_near"))
                  .drop("_near"))
    return marked.withColumnRenamed("_suspect", "_near")


def _split_large_table(spec: TableSpec, df: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """As :func:`_split_table`, but whole rows are only shuffled if their key may repeat or a parent may be missing."""
    marked = _suspects(spec, df, accepted)
    sound = marked.where(~F.col("_near")).drop("_near")
    missing = reduce(or_, (F.col(c).isNull() for c in spec.required), F.lit(False))
    null_key = reduce(or_, (F.col(k).isNull() for k in spec.key))
    reason = F.when(null_key, F.lit("null_key")).when(missing, F.lit("not_null"))
    return sound.withColumn("_reason", reason).unionByName(
        _split_table(spec, marked.where("_near").drop("_near"), accepted))


def _split_table(spec: TableSpec, df: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    rows = df.distinct()
    key_null = None
    for k in spec.key:
        key_null = F.col(k).isNull() if key_null is None else key_null | F.col(k).isNull()
    group = Window.partitionBy(*spec.key)
    rows = rows.withColumn("_key_rows", F.count(F.lit(1)).over(group))
    reason = F.when(key_null, F.lit("null_key")).when(F.col("_key_rows") > 1, F.lit("duplicate_key"))
    required_null = None
    for c in spec.required:
        required_null = F.col(c).isNull() if required_null is None else required_null | F.col(c).isNull()
    if required_null is not None:
        reason = reason.when(required_null, F.lit("not_null"))
    flags = []
    for i, ref in enumerate(spec.references):
        flag = f"_has_parent_{i}"
        parent_keys = (accepted[ref.parent]
                       .select(F.col(ref.parent_column).alias(f"_parent_{i}"))
                       .withColumn(flag, F.lit(True)))
        rows = rows.join(parent_keys, rows[ref.column] == parent_keys[f"_parent_{i}"], "left")
        rows = rows.drop(f"_parent_{i}")
        reason = reason.when(F.col(ref.column).isNotNull() & F.col(flag).isNull(),
                             F.lit(f"orphan:{ref.column}"))
        flags.append(flag)
    judged = rows.withColumn("_reason", reason).drop("_key_rows", *flags)
    return judged


def _accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("_reason").isNull()).drop("_reason")


def _rejected(spec: TableSpec, judged: DataFrame) -> DataFrame:
    return (judged.filter(F.col("_reason").isNotNull())
            .groupBy(F.lit(spec.name).alias("table_name"), key_text(*spec.key).alias("row_key"))
            .agg(F.min("_reason").alias("reason"), F.count(F.lit(1)).alias("rows")))


def _levels(specs):
    """Specs grouped so that every table comes after the parents it references."""
    done: set[str] = set()
    remaining = list(specs)
    levels = []
    while remaining:
        level = [s for s in remaining if all(r.parent in done for r in s.references)]
        levels.append(level)
        done |= {s.name for s in level}
        remaining = [s for s in remaining if s.name not in done]
    return levels


def integrity_split(tables: Mapping[str, DataFrame], persist=None) -> IntegrityResult:
    """Split one delivery (batch rows of the batched tables, whole master tables).

    Exact repeats count once.  The first applying reason rejects a row: a NULL key
    part, a key shared by differing rows (all of them rejected), a NULL required
    column, then a set reference with no *accepted* parent, so rejects cascade
    from parents to children.  Before judging, dangling manager references are
    cleared and bridge pairs lacking a parent are dropped.  Returns the accepted
    tables and one reject row per rejected key with the number of distinct rows.

    ``persist(name, df) -> df``, when given, writes each judged table (rows with
    their reject reason) as soon as it is judged; accepted and rejected rows are
    read from it, so children join the written parents instead of recomputing them.
    """
    employees_cleaned = manager_reference_cleanup(tables["employees"])
    prepared = dict(tables)
    prepared["employees"] = employees_cleaned.drop("cleared")
    prepared["employee_territories"] = territory_bridge_filter(
        tables["employee_territories"], tables["employees"], tables["territories"])
    accepted: dict[str, DataFrame] = {}
    rejects = []
    for level in _levels(INTEGRITY_SPECS):
        judged = {spec.name: (_split_large_table if spec.name in LARGE_TABLES else _split_table)(spec, prepared[spec.name], accepted)
                  for spec in level}
        if persist is not None:
            judged = in_parallel({name: (lambda n=name, df=df: persist(f"judged_{n}", df))
                                  for name, df in judged.items()})
        for spec in level:
            accepted[spec.name] = _accepted(judged[spec.name])
            rejects.append(_rejected(spec, judged[spec.name]))
    for name, df in tables.items():
        if name not in accepted:
            accepted[name] = df
    out = rejects[0]
    for r in rejects[1:]:
        out = out.unionByName(r)
    return IntegrityResult(Tables(accepted), out, employees_cleaned)


def standardize_party_countries(tables: Mapping[str, DataFrame]) -> Tables:
    """Apply the country recoding to the country column of each party table present."""
    out = dict(tables)
    for table, column in COUNTRY_COLUMNS.items():
        if table in out:
            out[table] = out[table].withColumn(column, standardize_country(column))
    return Tables(out)


def country_standardize_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per distinct original country value of each party column: its recoded value and row count."""
    parts = []
    for table, column in COUNTRY_COLUMNS.items():
        df = tables[table]
        parts.append(df.filter(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("original"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "original", standardize_country("original").alias("standardized"),
                             "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_mismatch(tables: Mapping[str, DataFrame], country_facts: DataFrame) -> DataFrame:
    """Trimmed country values of the party columns that the country table lacks,
    before and after recoding, per table and over all tables ('all')."""
    known = country_facts.select(F.col("country").alias("_known")).distinct()
    parts = []
    for table, column in COUNTRY_COLUMNS.items():
        values = tables[table].select(F.col(column).alias("v")).distinct()
        for stage, expr in (("before", F.trim(F.col("v"))),
                            ("after", F.trim(standardize_country(F.col("v"))))):
            parts.append(values.select(F.lit(stage).alias("stage"), F.lit(table).alias("table_name"),
                                       expr.alias("country")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    missing = (values.filter(F.col("country").isNotNull() & (F.col("country") != F.lit("")))
               .distinct()
               .join(F.broadcast(known), F.col("country") == F.col("_known"), "left_anti"))
    overall = missing.select("stage", F.lit("all").alias("table_name"), "country").distinct()
    return missing.unionByName(overall)
