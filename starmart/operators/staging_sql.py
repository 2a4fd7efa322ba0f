"""Plain SQL statements of the staging, integrity and repair jobs, for DuckDB over the
raw tables registered under their own names."""

from __future__ import annotations

from starmart.functions.geo import COUNTRY_REGIONS, FAX_MASKS, DEFAULT_FAX_MASK
from starmart.operators.warehouse_sql import (DELTA_LINE_REJECTS_SQL, clean_number_sql,
                                              parse_date_sql, std_country_sql)


def _key_text(cols):
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)


def _judged(name, source, key, required=(), refs=()):
    """Distinct rows of ``source`` with their reject reason (NULL when accepted)."""
    key_cols = [k.strip() for k in key.split(",")]
    null_key = " OR ".join(f"{k} IS NULL" for k in key_cols)
    req = " OR ".join(f"{c} IS NULL" for c in required) or "FALSE"
    orphan = "".join(f" WHEN {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM acc_{parent}) "
                     f"THEN 'orphan:{c}'" for c, parent, pk in refs)
    return (f"j_{name} AS (SELECT *, CASE WHEN {null_key} THEN 'null_key' WHEN _n > 1 THEN "
            f"'duplicate_key' WHEN {req} THEN 'not_null'{orphan} END AS _reason FROM "
            f"(SELECT *, count(*) OVER (PARTITION BY {key}) AS _n FROM (SELECT DISTINCT * FROM {source}))), "
            f"acc_{name} AS (SELECT * FROM j_{name} WHERE _reason IS NULL), "
            f"r_{name} AS (SELECT '{name}' AS table_name, {_key_text(key_cols)} AS row_key, "
            f"min(_reason) AS reason, count(*) AS rows FROM j_{name} WHERE _reason IS NOT NULL "
            f"GROUP BY ALL)")


INTEGRITY_REJECTS_SQL = "WITH " + ", ".join([
    _judged("categories", "categories", "category_id", ("category_name",)),
    _judged("suppliers", "suppliers", "supplier_id", ("company_name",)),
    _judged("shippers", "shippers", "shipper_id", ("company_name",)),
    _judged("customers", "(SELECT * EXCLUDE (batch_no) FROM customers WHERE batch_no = 1)",
            "customer_id", ("company_name",)),
    "e_clean AS (SELECT e.* REPLACE (CASE WHEN e.reports_to IN (SELECT employee_id FROM employees) "
    "THEN e.reports_to END AS reports_to) FROM employees e)",
    _judged("employees", "e_clean", "employee_id", ("last_name", "first_name")),
    _judged("territories", "territories", "territory_id", ("territory_description", "region_id")),
    "et_clean AS (SELECT DISTINCT employee_id, territory_id FROM employee_territories "
    "WHERE employee_id IN (SELECT employee_id FROM employees) "
    "AND territory_id IN (SELECT territory_id FROM territories))",
    _judged("employee_territories", "et_clean", "employee_id, territory_id"),
    _judged("products", "products", "product_id", ("product_name",),
            (("supplier_id", "suppliers", "supplier_id"), ("category_id", "categories", "category_id"))),
    _judged("order_headers", "(SELECT * EXCLUDE (batch_no) FROM order_headers WHERE batch_no = 1)",
            "order_id", (), (("customer_id", "customers", "customer_id"),
                             ("employee_id", "employees", "employee_id"),
                             ("ship_via", "shippers", "shipper_id"))),
    _judged("order_details", "(SELECT * EXCLUDE (batch_no) FROM order_details WHERE batch_no = 1)",
            "order_id, product_id", ("unit_price", "quantity", "discount"),
            (("order_id", "order_headers", "order_id"), ("product_id", "products", "product_id"))),
]) + " " + " UNION ALL ".join(f"SELECT * FROM r_{t}" for t in (
    "categories", "suppliers", "shippers", "customers", "employees", "territories",
    "employee_territories", "products", "order_headers", "order_details"))

# Rejected rows per delivery batch, table and reason: the initial integrity split is
# batch 1, later batches count the delta order lines that were rejected.
REJECT_TREND_SQL = (
    "SELECT 1 AS batch_no, table_name, reason, CAST(sum(rows) AS BIGINT) AS rows FROM ("
    + INTEGRITY_REJECTS_SQL + ") GROUP BY table_name, reason UNION ALL "
    "SELECT CAST(batch_no AS INTEGER), 'order_details', reason, CAST(count(*) AS BIGINT) FROM ("
    + DELTA_LINE_REJECTS_SQL + ") GROUP BY batch_no, reason")

_COUNTRY_COLUMNS = (("customers", "country"), ("suppliers", "country"), ("employees", "country"),
                    ("order_headers", "ship_country"))

COUNTRY_STANDARDIZE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS original, "
    f"{std_country_sql(c)} AS standardized, count(*) AS rows FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c}" for t, c in _COUNTRY_COLUMNS)

COUNTRY_MISMATCH_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT 'before' AS stage, '{t}' AS table_name, trim({c}) AS country FROM {t} UNION ALL "
    f"SELECT 'after', '{t}', trim({std_country_sql(c)}) FROM {t}" for t, c in _COUNTRY_COLUMNS) + """),
m AS (SELECT DISTINCT stage, table_name, country FROM v WHERE country IS NOT NULL AND country <> ''
      AND country NOT IN (SELECT country FROM country_facts WHERE country IS NOT NULL))
SELECT * FROM m UNION ALL SELECT DISTINCT stage, 'all', country FROM m"""

CONFORM_ORDER_HEADERS_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"{parse_date_sql(c)} AS {c}" for c in ("order_date", "required_date", "shipped_date")) +
    ") FROM order_headers")

CONFORM_COUNTRY_FACTS_SQL = f"""
SELECT country, largest_city,
       CASE WHEN {clean_number_sql('population')} = floor({clean_number_sql('population')})
            THEN CAST({clean_number_sql('population')} AS BIGINT) END AS population,
       CAST({clean_number_sql('density')} AS DOUBLE) AS density,
       CAST({clean_number_sql('land_area')} AS DOUBLE) AS land_area,
       CAST({clean_number_sql('gdp')} AS DOUBLE) AS gdp,
       life_expectancy,
       CAST({clean_number_sql('minimum_wage')} AS DOUBLE) AS minimum_wage,
       CAST({clean_number_sql('unemployment_rate')} AS DOUBLE) AS unemployment_rate,
       latitude, longitude
FROM country_facts"""

MANAGER_REFERENCE_CLEANUP_SQL = """
SELECT employee_id,
       CASE WHEN reports_to IN (SELECT employee_id FROM employees) THEN reports_to END AS reports_to,
       reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM employees) AS cleared
FROM employees"""

TERRITORY_BRIDGE_FILTER_SQL = """
SELECT DISTINCT employee_id, territory_id FROM employee_territories
WHERE employee_id IN (SELECT employee_id FROM employees)
  AND territory_id IN (SELECT territory_id FROM territories)"""

SURROGATE_KEYS_SQL = """
SELECT customer_id, first_batch,
       row_number() OVER (ORDER BY first_batch, customer_id) AS sk
FROM (SELECT customer_id, CAST(min(batch_no) AS INTEGER) AS first_batch FROM customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

_REGION_ROWS = ", ".join(f"({i}, '{n}', '{r}')" for i, (n, r) in enumerate(COUNTRY_REGIONS))
REGION_MAP_CTE = f"region_map(position, map_country, map_region) AS (VALUES {_REGION_ROWS})"

FILL_PARTY_REGION_SQL = f"""
WITH {REGION_MAP_CTE}
SELECT 'suppliers' AS entity, supplier_id AS party_id, country,
       coalesce((SELECT map_region FROM region_map WHERE map_country = s.country), 'Business Region') AS new_region
FROM suppliers s WHERE region IS NULL OR region = ''
UNION ALL
SELECT 'employees', employee_id, country,
       coalesce((SELECT map_region FROM region_map WHERE map_country = e.country), 'Corporate Region')
FROM employees e WHERE region IS NULL OR region = ''"""

COUNTRY_ALIAS_TABLE_SQL = """
SELECT DISTINCT trim(upper(country)) AS country_norm, country AS country_original,
       CASE WHEN trim(upper(country)) IN ('UNITED STATES', 'USA', 'US') THEN 'North America'
            WHEN trim(upper(country)) IN ('UNITED KINGDOM', 'UK', 'ENGLAND', 'SCOTLAND', 'WALES') THEN 'Western Europe'
            ELSE 'Unknown' END AS inferred_region
FROM country_facts WHERE country IS NOT NULL"""

_FAX = "CASE country " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FAX_MASKS.items()) + \
       f" ELSE '{DEFAULT_FAX_MASK}' END"

FILL_FAX_SQL = f"""
SELECT 'suppliers' AS entity, CAST(supplier_id AS VARCHAR) AS party_key, country,
       {_FAX} || ' (Generated)' AS new_fax, TRUE AS synthetic
FROM suppliers WHERE fax IS NULL OR fax = ''
UNION ALL
SELECT DISTINCT 'customers', customer_id, country, {_FAX} || ' (Auto-generated)', TRUE
FROM customers WHERE batch_no = 1 AND (fax IS NULL OR fax = '')"""

IMPUTE_MIN_WAGE_SQL = f"""
WITH t AS (SELECT country, {clean_number_sql('gdp')} AS g FROM country_facts
           WHERE {clean_number_sql('minimum_wage')} IS NULL AND {clean_number_sql('gdp')} IS NOT NULL)
SELECT country, CAST(g AS DOUBLE) AS gdp,
       CAST(CASE WHEN g > 50000 THEN round(g * 0.0003, 2) WHEN g > 20000 THEN round(g * 0.0002, 2)
                 WHEN g > 5000 THEN round(g * 0.0001, 2) ELSE 1.0 END AS DOUBLE) AS minimum_wage
FROM t"""

REGION_CASCADE_SQL = f"""
WITH {REGION_MAP_CTE},
gaps AS (SELECT DISTINCT customer_id, country, city FROM customers
         WHERE batch_no = 1 AND (region IS NULL OR region = '')),
tiers AS (
  SELECT g.*,
    CASE WHEN g.country <> '' THEN (SELECT map_region FROM region_map WHERE map_country = g.country) END AS t1,
    CASE WHEN g.country <> '' THEN (SELECT map_region FROM region_map
          WHERE contains(upper(map_country), upper(g.country)) OR contains(upper(g.country), upper(map_country))
          ORDER BY position LIMIT 1) END AS t2,
    (SELECT cf.country FROM country_facts cf
      WHERE (g.country <> '' AND contains(upper(cf.country), upper(g.country)))
         OR (g.city <> '' AND contains(upper(cf.largest_city), upper(g.city)))
      ORDER BY cf.country LIMIT 1) AS t3_country
  FROM gaps g)
SELECT customer_id, country, city,
       coalesce(t1, t2, CASE WHEN t3_country IS NOT NULL THEN coalesce(
           (SELECT map_region FROM region_map WHERE map_country = t3_country), 'Global Region') END,
           'International Region') AS region,
       CASE WHEN t1 IS NOT NULL THEN 'exact' WHEN t2 IS NOT NULL THEN 'substring'
            WHEN t3_country IS NOT NULL THEN 'country_table' ELSE 'default' END AS method
FROM tiers"""

LATE_ORDER_ARRIVALS_SQL = f"""
WITH firsts AS (SELECT order_id, min(batch_no) AS fb FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1),
rows AS (SELECT h.* FROM order_headers h JOIN firsts f ON h.order_id = f.order_id AND h.batch_no = f.fb),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
         {", ".join(c + " DESC NULLS LAST" for c in ("order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country", "batch_no"))}) AS rn FROM rows) WHERE rn = 1),
dated AS (SELECT order_id, CAST(batch_no AS INTEGER) AS first_batch,
          CAST({parse_date_sql('order_date')} AS DATE) AS order_date,
          CASE batch_no WHEN 2 THEN DATE '2024-07-01' WHEN 3 THEN DATE '2024-10-01' END AS ws FROM best)
SELECT order_id, first_batch, order_date, CAST(date_diff('day', order_date, ws) AS INTEGER) AS lateness_days
FROM dated WHERE ws IS NOT NULL AND order_date < ws"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, count(*) / (SELECT count(*) FROM order_details) AS share_estimate
FROM order_details GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM order_details) >= 0.01"""

_DELTA_KEYS = (("customers", "customer_id"), ("order_headers", "order_id"),
               ("order_details", "order_id, product_id"))

DELTA_AVAILABILITY_SQL = " UNION ALL ".join(
    f"SELECT CAST(b AS INTEGER) AS batch_no, '{t}' AS table_name, "
    f"(SELECT count(*) FROM {t} WHERE batch_no = b) AS rows, "
    f"CASE WHEN (SELECT count(*) FROM {t} WHERE batch_no = b) > 0 THEN 'PASS' ELSE 'WARNING' END AS status, "
    + (f"(SELECT min(CAST({parse_date_sql('order_date')} AS DATE)) FROM order_headers WHERE batch_no = b) AS first_order_date, "
       f"(SELECT max(CAST({parse_date_sql('order_date')} AS DATE)) FROM order_headers WHERE batch_no = b) AS last_order_date, "
       f"(SELECT count({parse_date_sql('order_date')}) FROM order_headers WHERE batch_no = b) AS dated_orders "
       if t == "order_headers" else
       "CAST(NULL AS DATE) AS first_order_date, CAST(NULL AS DATE) AS last_order_date, "
       "CAST(NULL AS BIGINT) AS dated_orders ")
    + "FROM (VALUES (2), (3)) AS v(b)" for t, _ in _DELTA_KEYS)

_DATES = ", ".join(f"{parse_date_sql(c)} AS {c}" for c in ("order_date", "required_date", "shipped_date"))

DELTA_STAGE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT CAST(b AS INTEGER) AS batch_no, '{t}' AS table_name, "
    f"(SELECT count(*) FROM {src} WHERE batch_no = b) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {src} WHERE batch_no = b)) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {src} WHERE batch_no = b AND "
    + " AND ".join(f"{x.strip()} IS NOT NULL" for x in k.split(",")) + ")) AS distinct_keys "
    "FROM (VALUES (2), (3)) AS v(b)"
    for t, k in _DELTA_KEYS
    for src in ([f"(SELECT * REPLACE ({_DATES}) FROM order_headers)"] if t == "order_headers" else [t]))

_CONVERTED = (("order_headers", "order_date", "date"), ("order_headers", "required_date", "date"),
              ("order_headers", "shipped_date", "date"), ("employees", "birth_date", "date"),
              ("employees", "hire_date", "date"), ("country_facts", "population", "whole"),
              ("country_facts", "density", "number"), ("country_facts", "land_area", "number"),
              ("country_facts", "gdp", "number"), ("country_facts", "minimum_wage", "number"),
              ("country_facts", "unemployment_rate", "number"))


def _converted(col: str, kind: str) -> str:
    if kind == "date":
        return parse_date_sql(col)
    if kind == "whole":
        v = clean_number_sql(col)
        return f"(CASE WHEN {v} = floor({v}) THEN {v} END)"
    return clean_number_sql(col)


STAGE_RAW_BATCHES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS blank, "
    f"count(*) FILTER (WHERE NOT ({c} IS NULL OR trim({c}) = '') AND {_converted(c, k)} IS NULL) AS failed "
    f"FROM {t}" for t, c, k in _CONVERTED)

_CUSTOMER_ORDER = ("customer_id", "company_name", "contact_name", "contact_title", "address",
                   "city", "region", "postal_code", "country", "phone", "fax", "batch_no",
                   "delivered_country")
_HEADER_ORDER = ("order_id", "customer_id", "employee_id", "order_date", "required_date",
                 "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city",
                 "ship_region", "ship_postal_code", "ship_country", "batch_no")
_REGION_OF = "(SELECT map_region FROM region_map WHERE map_country = d.delivered_country)"

DELTA_CUSTOMERS_CTE = f"""{REGION_MAP_CTE},
dcust AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, customer_id
          ORDER BY {", ".join(c + " DESC NULLS LAST" for c in _CUSTOMER_ORDER)}) AS _rn
          FROM (SELECT * REPLACE ({std_country_sql('country')} AS country), country AS delivered_country
                FROM customers WHERE batch_no IN (2, 3) AND customer_id IS NOT NULL)) WHERE _rn = 1),
filled AS (SELECT d.*, (d.region IS NULL OR d.region = '') AS empty_region,
           CASE WHEN d.region IS NULL OR d.region = '' THEN coalesce({_REGION_OF}, 'Unknown Region')
                ELSE d.region END AS new_region FROM dcust d)"""

FILL_DELTA_REGION_SQL = f"""WITH {DELTA_CUSTOMERS_CTE}
SELECT CAST(batch_no AS INTEGER) AS batch_no, customer_id, delivered_country AS country,
       region AS old_region, new_region FROM filled WHERE empty_region"""

INHERIT_SHIPPING_SQL = f"""WITH {DELTA_CUSTOMERS_CTE},
dh AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, order_id
       ORDER BY {", ".join(c + " DESC NULLS LAST" for c in _HEADER_ORDER)}) AS _rn
       FROM order_headers WHERE batch_no IN (2, 3) AND order_id IS NOT NULL) WHERE _rn = 1)
SELECT CAST(h.batch_no AS INTEGER) AS batch_no, h.order_id,
       coalesce(h.ship_region, f.new_region) AS ship_region,
       coalesce(h.ship_postal_code, f.postal_code) AS ship_postal_code,
       h.shipped_date IS NULL AS pending
FROM dh h LEFT JOIN filled f ON h.batch_no = f.batch_no AND h.customer_id = f.customer_id
WHERE h.ship_region IS NULL OR h.ship_postal_code IS NULL OR h.shipped_date IS NULL"""

EMPLOYEE_TERRITORY_COVERAGE_SQL = """
WITH emp AS (SELECT * FROM employees WHERE employee_id IS NOT NULL AND last_name IS NOT NULL
             AND first_name IS NOT NULL),
bridge AS (SELECT DISTINCT employee_id, territory_id FROM employee_territories
           WHERE employee_id IN (SELECT employee_id FROM employees)
             AND territory_id IN (SELECT territory_id FROM territories)),
cov AS (SELECT b.employee_id, count(DISTINCT b.territory_id) AS territories,
               count(DISTINCT trim(t.region_description)) AS regions,
               array_to_string(list_sort(list_distinct(list(trim(t.region_description)))), ', ') AS region_names
        FROM bridge b JOIN territories t USING (territory_id) GROUP BY b.employee_id)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name,
       coalesce(c.territories, 0) AS territories, coalesce(c.regions, 0) AS regions,
       coalesce(c.region_names, '') AS region_names
FROM emp e LEFT JOIN cov c USING (employee_id)"""
