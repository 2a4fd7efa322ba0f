"""Quality checks.  Every check returns the same columns:

check, entity, status, severity, failed_rows, total_rows, value, details

A check is an aggregate over its table plus a grading expression; the checks
of one table are fused into a single ``agg`` so a table is scanned once.
Offender samples are bounded aggregates or top-k queries, never collected
whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.text import is_blank

CHECK_SCHEMA = ("check string, entity string, status string, severity string, "
                "failed_rows bigint, total_rows bigint, value double, details string")
CHECK_COLUMNS = ("check", "entity", "status", "severity", "failed_rows", "total_rows", "value",
                 "details")

# Allowed customer contact titles.
CONTACT_TITLES = ("Owner", "Sales Representative", "Marketing Manager", "Accounting Manager",
                  "Order Administrator", "Purchasing Agent", "Sales Agent", "Sales Associate",
                  "Marketing Assistant", "Sales Manager", "Assistant Sales Agent")

# Named text patterns; \d, \w and \s follow Unicode (the (?U) flag is added when matching).
FORMAT_PATTERNS = {
    "email": r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$",
    "phone": r"^\+?[\d\s\-\(\)]{10,}$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "postal_code": r"^[\d\w\s\-]{3,10}$",
    "customer_id": r"^[A-Z]{3,5}$",
    "currency": r"^[A-Z]{3}$",
}

COMPLETENESS_FIELDS = {
    "customers": ("company_name", "contact_name", "address", "city", "country", "phone"),
    "order_headers": ("customer_id", "order_date", "ship_address", "ship_city", "ship_country"),
    "suppliers": ("company_name", "address", "city", "country", "phone"),
    "employees": ("last_name", "first_name", "title", "hire_date", "city", "country"),
    "products": ("product_name", "supplier_id", "category_id", "unit_price"),
    "order_details": ("order_id", "product_id", "unit_price", "quantity", "discount"),
}

NOT_NULL_COLUMNS = {
    "customers": ("customer_id", "company_name"),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "unit_price", "quantity", "discount"),
    "products": ("product_id", "product_name"),
    "suppliers": ("supplier_id", "company_name"),
    "employees": ("employee_id", "last_name", "first_name"),
    "territories": ("territory_id", "territory_description", "region_id"),
    "categories": ("category_id", "category_name"),
    "shippers": ("shipper_id", "company_name"),
}

UNIQUE_KEYS = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
    "products": ("product_id",),
    "suppliers": ("supplier_id",),
    "employees": ("employee_id",),
}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def result(check, entity, status, severity, failed, total, value, details=None,
           keep=True) -> Column:
    """One check result as a struct (all arguments may be columns or literals).

    ``keep`` may be a condition; results where it is false are dropped.
    """
    return F.struct(
        _lit_or_col(keep).alias("_keep"),
        _lit_or_col(check).cast("string").alias("check"),
        _lit_or_col(entity).cast("string").alias("entity"),
        _lit_or_col(status).cast("string").alias("status"),
        _lit_or_col(severity).cast("string").alias("severity"),
        _lit_or_col(failed).cast("bigint").alias("failed_rows"),
        _lit_or_col(total).cast("bigint").alias("total_rows"),
        _lit_or_col(value).cast("double").alias("value"),
        _lit_or_col(details).cast("string").alias("details"))


def explode_results(row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return (row.select(F.inline(F.array(*structs))).filter(F.col("_keep"))
            .drop("_keep"))


class Fused:
    """Checks of several tables planned together: each table gets one ``agg`` holding
    every count its checks need, then one row per result.  A suite therefore scans
    each of its tables once, however many checks it runs."""

    def __init__(self):
        self._frames: dict[str, DataFrame] = {}
        self._aggs: dict[str, list[Column]] = {}
        self._results: dict[str, list[Column]] = {}
        self._extra: list[DataFrame] = []
        self._n = 0

    def name(self, stem: str) -> str:
        self._n += 1
        return f"_{stem}_{self._n}"

    def add(self, key: str, df: DataFrame, aggs: Sequence[Column], results: Sequence[Column]) -> None:
        if key not in self._frames:
            self._frames[key] = df
            self._aggs[key] = []
            self._results[key] = []
        self._aggs[key].extend(aggs)
        self._results[key].extend(results)

    def add_frame(self, df: DataFrame) -> None:
        self._extra.append(df)

    def frame(self) -> DataFrame:
        parts = [explode_results(self._frames[k].agg(*self._aggs[k]), self._results[k])
                 for k in self._frames]
        return union_all(parts + self._extra)


def grade_any(failed: Column, fail_status="FAIL", fail_severity="HIGH"):
    """(status, severity): PASS/LOW when nothing failed, else the given grade."""
    bad = failed > 0
    return (F.when(bad, F.lit(fail_status)).otherwise(F.lit("PASS")),
            F.when(bad, F.lit(fail_severity)).otherwise(F.lit("LOW")))


def grade_share(failed: Column, value: Column, warn_below: float):
    """PASS/LOW with no failures, WARNING/MEDIUM under ``warn_below`` percent, else FAIL/HIGH."""
    status = (F.when(failed == 0, F.lit("PASS"))
              .when(value < warn_below, F.lit("WARNING")).otherwise(F.lit("FAIL")))
    return status, severity_for(status)


def severity_for(status: Column) -> Column:
    return (F.when(status == "PASS", F.lit("LOW")).when(status == "WARNING", F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))


def pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))


# --- single checks -----------------------------------------------------------------


def plan_row_count(fz: Fused, tables: Mapping[str, DataFrame], minimum: int = 1) -> None:
    for name, df in tables.items():
        n = fz.name("rows")
        c = F.col(n)
        ok = c >= minimum
        fz.add(name, df, [F.count(F.lit(1)).alias(n)], [result(
            "row_count", name, F.when(ok, "PASS").otherwise("FAIL"),
            F.when(ok, "LOW").otherwise("HIGH"), 0, c, c,
            F.concat(F.lit(f"minimum {minimum}, found "), c.cast("string")))])


def check_row_count(tables: Mapping[str, DataFrame], minimum: int = 1) -> DataFrame:
    fz = Fused()
    plan_row_count(fz, tables, minimum)
    return fz.frame()


def plan_not_null(fz: Fused, tables: Mapping[str, DataFrame],
                  columns: Mapping[str, Sequence[str]] = NOT_NULL_COLUMNS) -> None:
    for name, cols in columns.items():
        if name not in tables:
            continue
        n = fz.name("rows")
        aggs, structs = [F.count(F.lit(1)).alias(n)], []
        for c in cols:
            f = fz.name("null")
            aggs.append(F.count_if(F.col(c).isNull()).alias(f))
            failed = F.col(f)
            status, severity = grade_any(failed)
            structs.append(result("not_null", f"{name}.{c}", status, severity, failed,
                                  F.col(n), pct(failed, F.col(n)),
                                  F.concat(failed.cast("string"), F.lit(" NULL values"))))
        fz.add(name, tables[name], aggs, structs)


def check_not_null(tables: Mapping[str, DataFrame],
                   columns: Mapping[str, Sequence[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    fz = Fused()
    plan_not_null(fz, tables, columns)
    return fz.frame()


def check_referential(tables: Mapping[str, DataFrame],
                      references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Child rows whose set reference matches no parent row.

    Children are counted per distinct value before the join, so a value held by a
    large share of the rows is one row in the join.
    """
    parts = []
    for child, column, parent, parent_column in references:
        values = (tables[child].filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(parent_column).alias("_p")).distinct()
        joined = values.join(parents, values["_v"] == parents["_p"], "left")
        row = joined.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
                         F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_n"))),
                                    F.lit(0)).alias("_failed"))
        failed = F.col("_failed")
        status, severity = grade_any(failed, "FAIL", "CRITICAL")
        parts.append(explode_results(row, [result(
            "referential", f"{child}.{column}->{parent}", status, severity, failed,
            F.col("_total"), failed,
            F.concat(failed.cast("string"), F.lit(f" rows without a {parent} row")))]))
    return union_all(parts)


RANGE_RULES = (("unit_price", 0, None), ("quantity", 1, 1000), ("discount", 0, 1))


def plan_range(fz: Fused, order_details: DataFrame, rules=RANGE_RULES,
               key: str = "order_details") -> None:
    n = fz.name("rows")
    aggs, structs = [F.count(F.lit(1)).alias(n)], []
    for column, lo, hi in rules:
        c = F.col(column)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (c < lo)
        if hi is not None:
            outside = outside | (c > hi)
        f = fz.name("out")
        aggs.append(F.count_if(c.isNotNull() & outside).alias(f))
        failed = F.col(f)
        status, severity = grade_any(failed, "FAIL", "MEDIUM")
        structs.append(result("range", f"order_details.{column}", status, severity, failed,
                              F.col(n), failed, f"bounds [{lo}, {hi}]"))
    fz.add(key, order_details, aggs, structs)


def check_range(order_details: DataFrame, rules=RANGE_RULES) -> DataFrame:
    fz = Fused()
    plan_range(fz, order_details, rules)
    return fz.frame()


def plan_completeness(fz: Fused, tables: Mapping[str, DataFrame],
                      fields: Mapping[str, Sequence[str]] = COMPLETENESS_FIELDS) -> None:
    for name, cols in fields.items():
        if name not in tables:
            continue
        df = tables[name]
        types = dict(df.dtypes)
        rows = fz.name("rows")
        aggs = [F.count(F.lit(1)).alias(rows)]
        miss = []
        for c in cols:
            missing = is_blank(c) if types[c] == "string" else F.col(c).isNull()
            m = fz.name("miss")
            aggs.append(F.count_if(missing).alias(m))
            miss.append(F.col(m))
        n = F.col(rows)
        missing_total = sum(miss, F.lit(0))
        score = sum((F.lit(100.0) * (n - m) / n for m in miss), F.lit(0.0)) / F.lit(len(cols))
        score = F.when(n > 0, score).otherwise(F.lit(0.0))
        status = (F.when(n == 0, "WARNING").when(score >= 95, "PASS")
                  .when(score >= 80, "WARNING").otherwise("FAIL"))
        fz.add(name, df, aggs, [result(
            "completeness", name, status, severity_for(status), missing_total, n, score,
            F.concat(F.lit("fields: " + ", ".join(cols) + "; missing cells "),
                     missing_total.cast("string")))])


def check_completeness(tables: Mapping[str, DataFrame],
                       fields: Mapping[str, Sequence[str]] = COMPLETENESS_FIELDS) -> DataFrame:
    fz = Fused()
    plan_completeness(fz, tables, fields)
    return fz.frame()


def _samples(values: Column, failing: Column) -> Column:
    """Up to three failing values, from a bounded aggregate: the smallest, the largest
    and the shortest (smallest among equally short), without repeats."""
    v = F.when(failing, values)
    shortest = F.min(F.when(failing, F.struct(F.length(values).alias("n"), values.alias("v"))))["v"]
    return F.concat_ws(", ", F.array_distinct(F.array_compact(F.array(F.min(v), F.max(v), shortest))))


def plan_format(fz: Fused, tables: Mapping[str, DataFrame],
                pairs: Sequence[tuple[str, str, str]]) -> None:
    for table, column, pattern in pairs:
        c = F.col(column)
        tested_expr = ~is_blank(c)
        bad = tested_expr & ~c.rlike("(?U)" + FORMAT_PATTERNS[pattern])
        t, f, smp = fz.name("tested"), fz.name("bad"), fz.name("samples")
        tested, failed = F.col(t), F.col(f)
        value = pct(failed, tested)
        status = (F.when(tested == 0, "WARNING").when(failed == 0, "PASS")
                  .when(value < 5, "WARNING").otherwise("FAIL"))
        severity = F.when(tested == 0, "LOW").otherwise(severity_for(status))
        fz.add(table, tables[table],
               [F.count_if(tested_expr).alias(t), F.count_if(bad).alias(f),
                _samples(c, bad).alias(smp)],
               [result("format", f"{table}.{column}", status, severity, failed, tested, value,
                       F.concat(F.lit(f"pattern {pattern}; samples: "), F.col(smp)))])


def check_format(tables: Mapping[str, DataFrame],
                 pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Grade (table, column, pattern name) pairs; blank values are skipped."""
    fz = Fused()
    plan_format(fz, tables, pairs)
    return fz.frame()


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row frames side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def check_unique_key(tables: Mapping[str, DataFrame],
                     keys: Mapping[str, Sequence[str]] = UNIQUE_KEYS) -> DataFrame:
    parts = []
    for name, key in keys.items():
        if name not in tables:
            continue
        present = tables[name]
        for k in key:
            present = present.filter(F.col(k).isNotNull())
        groups = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_size"))
        totals = groups.agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("_n"),
                            F.coalesce(F.sum(F.when(F.col("_size") > 1, F.col("_size"))),
                                       F.lit(0)).alias("_dup"))
        label = F.concat(F.concat_ws("|", *[F.col(k).cast("string") for k in key]), F.lit(" x"),
                         F.col("_size").cast("string"))
        top = (groups.filter(F.col("_size") > 1)
               .orderBy(F.col("_size").desc(), *key).limit(3)
               .select(F.struct((-F.col("_size")).alias("s"), *[F.col(k) for k in key],
                                label.alias("label")).alias("g")))
        largest = top.agg(F.concat_ws("; ", F.transform(F.array_sort(F.collect_list("g")),
                                                        lambda g: g["label"])).alias("_largest"))
        row = _one_row_join(totals, largest)
        failed, n = F.col("_dup"), F.col("_n")
        value = pct(failed, n)
        status, severity = grade_share(failed, value, 1.0)
        parts.append(explode_results(row, [result(
            "unique_key", name, status, severity, failed, n, value,
            F.concat(F.lit("key " + ",".join(key) + "; largest groups: "), F.col("_largest")))]))
    return union_all(parts)


def check_freshness(order_headers: DataFrame, as_of: dt.datetime, sla_hours: float = 24.0,
                    warn_hours: float = 72.0) -> DataFrame:
    """Age in hours of the newest order date, with the span of dates in days."""
    ts = parse_text_timestamp("order_date")
    row = order_headers.agg(F.max(ts).alias("_hi"), F.min(ts).alias("_lo"),
                            F.count(ts).alias("_n"))
    as_of_ntz = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", F.col("_hi"), as_of_ntz) / F.lit(3600.0)
    status = (F.when(F.col("_hi").isNull(), "WARNING").when(age <= sla_hours, "PASS")
              .when(age <= warn_hours, "WARNING").otherwise("FAIL"))
    severity = (F.when(F.col("_hi").isNull(), "MEDIUM").otherwise(severity_for(status)))
    span = F.floor(F.timestamp_diff("SECOND", F.col("_lo"), F.col("_hi")) / F.lit(86400)).cast("int")
    out = row.select(
        F.lit("freshness").alias("check"), F.lit("order_headers.order_date").alias("entity"),
        status.alias("status"), severity.alias("severity"), F.lit(0).cast("bigint").alias("failed_rows"),
        F.col("_n").cast("bigint").alias("total_rows"), age.cast("double").alias("value"),
        span.alias("span_days"),
        F.concat(F.lit(f"SLA {sla_hours} h; newest "), F.col("_hi").cast("string")).alias("details"))
    return out


def check_cross_field(order_headers: DataFrame) -> DataFrame:
    """Order headers shipped before they were ordered, per batch, both dates known."""
    shipped, ordered = parse_text_timestamp("shipped_date"), parse_text_timestamp("order_date")
    both = shipped.isNotNull() & ordered.isNotNull()
    per_batch = order_headers.groupBy("batch_no").agg(
        F.count_if(both).alias("_t"), F.count_if(both & (shipped < ordered)).alias("_f"))
    failed = F.col("_f")
    status, severity = grade_any(failed)
    return per_batch.select(result(
        "cross_field", F.concat(F.lit("order_headers:batch_"), F.col("batch_no").cast("string")),
        status, severity, failed, F.col("_t"), failed,
        F.lit("rule shipped_date >= order_date")).alias("r")).select("r.*").drop("_keep")


def _top_values(df: DataFrame, column: str, failing: Column, k: int) -> DataFrame:
    """The k commonest failing values as one text cell (a top-k query), commonest first,
    ties by value."""
    top = (df.filter(failing).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.col("_c").desc(), F.col(column)).limit(k)
           .select(F.struct((-F.col("_c")).alias("c"), F.col(column).alias("v"),
                            F.concat(F.col(column), F.lit(" ("), F.col("_c").cast("string"),
                                     F.lit(")")).alias("label")).alias("t")))
    return top.agg(F.concat_ws(", ", F.transform(F.array_sort(F.collect_list("t")),
                                                 lambda t: t["label"])).alias("_top"))


def check_domain(customers: DataFrame, allowed: Sequence[str] = CONTACT_TITLES,
                 column: str = "contact_title", table: str = "customers") -> DataFrame:
    c = F.col(column)
    upper_allowed = [a.upper() for a in allowed]
    parts = []
    for suffix, bad in (("", ~c.isin(list(allowed))),
                        (":nocase", ~F.upper(c).isin(upper_allowed))):
        failing = c.isNotNull() & bad
        totals = customers.agg(F.count(c).alias("_n"), F.count_if(failing).alias("_f"))
        row = _one_row_join(totals, _top_values(customers, column, failing, 5))
        failed, n = F.col("_f"), F.col("_n")
        value = pct(failed, n)
        status, severity = grade_share(failed, value, 5.0)
        parts.append(explode_results(row, [result(
            "domain", f"{table}.{column}{suffix}", status, severity, failed, n, value,
            F.concat(F.lit("commonest offenders: "), F.coalesce(F.col("_top"), F.lit(""))))]))
    return union_all(parts)


def check_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("_d"))
        total = df.agg(F.count(F.lit(1)).alias("_n"))
        row = _one_row_join(total, distinct)
        surplus = F.col("_n") - F.col("_d")
        value = pct(surplus, F.col("_n"))
        status, severity = grade_share(surplus, value, 1.0)
        parts.append(explode_results(row, [result(
            "duplicate_rows", name, status, severity, surplus, F.col("_n"), value,
            F.concat(surplus.cast("string"), F.lit(" surplus copies")))]))
    return union_all(parts)


def plan_null_profile(fz: Fused, tables: Mapping[str, DataFrame]) -> None:
    """NULL shares of every column; the per-column counts are unpivoted and graded
    by one expression, so wide tables stay cheap to plan."""
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot(["_rows"], list(df.columns), "column", "failed")
        failed, n = F.col("failed"), F.col("_rows")
        value = pct(failed, n)
        status = F.when(value < 15, "WARNING").otherwise("FAIL")
        fz.add_frame(long.filter(failed > 0).select(result(
            "null_profile", F.concat(F.lit(f"{name}."), F.col("column")), status,
            severity_for(status), failed, n, value, "NULL share").alias("r"))
            .select("r.*").drop("_keep"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    fz = Fused()
    plan_null_profile(fz, tables)
    return fz.frame()


def plan_blank_rate(fz: Fused, customers: DataFrame, order_headers: DataFrame) -> None:
    for table, df, cols in (("customers", customers, ("region",)),
                            ("order_headers", order_headers,
                             ("ship_region", "ship_postal_code", "shipped_date"))):
        rows = fz.name("rows")
        aggs, structs = [F.count(F.lit(1)).alias(rows)], []
        for c in cols:
            b = fz.name("blank")
            aggs.append(F.count_if(is_blank(c)).alias(b))
            failed, n = F.col(b), F.col(rows)
            value = pct(failed, n)
            status = (F.when(failed == 0, "PASS").when(value < 10, "WARNING").otherwise("FAIL"))
            structs.append(result("blank_rate", f"{table}.{c}", status, severity_for(status),
                                  failed, n, value, "blank share"))
            if table == "customers":
                impact = F.when(failed > 0, "CRITICAL").otherwise("PASS")
                impact_sev = F.when(failed > 0, "CRITICAL").otherwise("LOW")
            else:
                impact = F.when(value < 50, "WARNING").otherwise("CRITICAL")
                impact_sev = F.when(value < 50, "MEDIUM").otherwise("HIGH")
            structs.append(result("business_impact", f"{table}.{c}", impact, impact_sev, failed,
                                  n, value, "business impact of blanks"))
        fz.add(table, df, aggs, structs)


def check_blank_rate(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Blank shares of customer region and the order shipping columns, each with a
    business-impact row."""
    fz = Fused()
    plan_blank_rate(fz, customers, order_headers)
    return fz.frame()


def plan_value_rules(fz: Fused, order_details: DataFrame, products: DataFrame,
                     order_headers: DataFrame) -> None:
    specs = (("order_details", order_details, (
                ("order_details.unit_price<0", F.col("unit_price") < 0, "FAIL", "HIGH"),
                ("order_details.quantity<=0", F.col("quantity") <= 0, "WARNING", "MEDIUM"))),
             ("products", products, (
                ("products.unit_price_null", F.col("unit_price").isNull(), "WARNING", "MEDIUM"),)),
             ("order_headers", order_headers, (
                ("order_headers.order_date_null", parse_text_timestamp("order_date").isNull(),
                 "FAIL", "CRITICAL"),)))
    for table, df, rules in specs:
        rows = fz.name("rows")
        aggs, structs = [F.count(F.lit(1)).alias(rows)], []
        for entity, predicate, fail_status, fail_sev in rules:
            f = fz.name("rule")
            aggs.append(F.count_if(predicate).alias(f))
            status, severity = grade_any(F.col(f), fail_status, fail_sev)
            structs.append(result("value_rule", entity, status, severity, F.col(f), F.col(rows),
                                  F.col(f), "offending rows"))
        fz.add(table, df, aggs, structs)


def check_value_rules(order_details: DataFrame, products: DataFrame,
                      order_headers: DataFrame) -> DataFrame:
    fz = Fused()
    plan_value_rules(fz, order_details, products, order_headers)
    return fz.frame()


def count_reconcile(sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame],
                    cleaned: Sequence[str] = ("employees", "employee_territories")) -> DataFrame:
    parts = []
    for name, src in sources.items():
        row = _one_row_join(src.agg(F.count(F.lit(1)).alias("_s")),
                            targets[name].agg(F.count(F.lit(1)).alias("_t")))
        diff = F.col("_s") - F.col("_t")
        if name in cleaned:
            status, severity = grade_any(F.abs(diff), "WARNING", "MEDIUM")
        else:
            status, severity = grade_any(F.abs(diff), "FAIL", "HIGH")
        parts.append(explode_results(row, [result("count_reconcile", name, status, severity, diff,
                                                  F.col("_s"), F.col("_t"),
                                                  "source rows vs accepted rows")]))
    return union_all(parts)


def lines_to_facts(accepted_lines: DataFrame, facts: DataFrame) -> DataFrame:
    row = _one_row_join(accepted_lines.agg(F.count(F.lit(1)).alias("_s")),
                        facts.agg(F.count(F.lit(1)).alias("_t")))
    diff = F.col("_s") - F.col("_t")
    status, severity = grade_any(F.abs(diff), "WARNING", "MEDIUM")
    return explode_results(row, [result("count_reconcile", "order_details->fact_sales", status,
                                        severity, diff, F.col("_s"), F.col("_t"),
                                        "accepted lines vs facts")])


def fact_key_nulls(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    row = facts.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(k).isNull()).alias(f"_null_{k}") for k in keys])
    structs = []
    for k in keys:
        failed = F.col(f"_null_{k}")
        status, severity = grade_any(failed, "WARNING", "MEDIUM")
        structs.append(result("fact_key_null", f"fact_sales.{k}", status, severity, failed,
                              F.col("_n"), failed, "facts with this key NULL"))
    return explode_results(row, structs)


def rollup(results: DataFrame, check: str, entity: str, fail_status="FAIL",
           fail_severity="HIGH") -> DataFrame:
    """One verdict row over a set of results: FAIL when any is not PASS."""
    row = results.agg(F.count_if(F.col("status") != "PASS").alias("_bad"),
                      F.count(F.lit(1)).alias("_n"))
    status, severity = grade_any(F.col("_bad"), fail_status, fail_severity)
    return explode_results(row, [result(check, entity, status, severity, F.col("_bad"),
                                        F.col("_n"), F.col("_bad"), "checks not passing")])
