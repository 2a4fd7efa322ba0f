"""Declared shape of the delivered tables: columns, keys, required columns, references."""

from __future__ import annotations

from dataclasses import dataclass, field

# Tables delivered per batch (batch_no 1 = initial load, later numbers = deltas).
BATCHED_TABLES = ("customers", "order_headers", "order_details")

# Master and reference tables, delivered whole.
MASTER_TABLES = ("products", "suppliers", "employees", "employee_territories",
                 "territories", "categories", "shippers", "country_facts")

RAW_TABLES = BATCHED_TABLES + MASTER_TABLES


@dataclass(frozen=True)
class Reference:
    """A child column that must name an accepted parent key when it is set."""
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)


# Integrity rules of the warehouse's integrity layer, parents before children
# so that rejected parents cascade into their children.
INTEGRITY_SPECS: tuple[TableSpec, ...] = (
    TableSpec("categories", ("category_id",), ("category_name",)),
    TableSpec("suppliers", ("supplier_id",), ("company_name",)),
    TableSpec("shippers", ("shipper_id",), ("company_name",)),
    TableSpec("customers", ("customer_id",), ("company_name",)),
    TableSpec("employees", ("employee_id",), ("last_name", "first_name")),
    TableSpec("territories", ("territory_id",), ("territory_description", "region_id")),
    TableSpec("employee_territories", ("employee_id", "territory_id")),
    TableSpec("products", ("product_id",), ("product_name",), (
        Reference("supplier_id", "suppliers", "supplier_id"),
        Reference("category_id", "categories", "category_id"),
    )),
    TableSpec("order_headers", ("order_id",), (), (
        Reference("customer_id", "customers", "customer_id"),
        Reference("employee_id", "employees", "employee_id"),
        Reference("ship_via", "shippers", "shipper_id"),
    )),
    TableSpec("order_details", ("order_id", "product_id"), ("unit_price", "quantity", "discount"), (
        Reference("order_id", "order_headers", "order_id"),
        Reference("product_id", "products", "product_id"),
    )),
)

SPEC_BY_NAME = {spec.name: spec for spec in INTEGRITY_SPECS}

# Declared references checked by the referential-integrity check, as
# (child table, child column, parent table, parent column).
DECLARED_REFERENCES = (
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "category_id", "categories", "category_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("employee_territories", "employee_id", "employees", "employee_id"),
    ("employee_territories", "territory_id", "territories", "territory_id"),
)

# Text columns that hold dates, and country statistics held as text.
DATE_TEXT_COLUMNS = {
    "order_headers": ("order_date", "required_date", "shipped_date"),
    "employees": ("birth_date", "hire_date"),
}
NUMERIC_TEXT_COLUMNS = {
    "country_facts": ("population", "density", "land_area", "gdp", "minimum_wage",
                      "unemployment_rate"),
}

# Business keys per batched table.
BATCH_KEYS = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_details": ("order_id", "product_id"),
}

# Customer attributes whose change opens a new type 2 version.
TRACKED_CUSTOMER_COLUMNS = ("address", "city", "region", "postal_code", "country",
                            "contact_name", "contact_title")

CUSTOMER_COLUMNS = ("customer_id", "company_name", "contact_name", "contact_title",
                    "address", "city", "region", "postal_code", "country", "phone", "fax")

ORDER_HEADER_COLUMNS = ("order_id", "customer_id", "employee_id", "order_date",
                        "required_date", "shipped_date", "ship_via", "freight",
                        "ship_name", "ship_address", "ship_city", "ship_region",
                        "ship_postal_code", "ship_country")

ORDER_LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")

# Country columns of the party tables, recoded to the country table's spelling.
COUNTRY_COLUMNS = {
    "customers": "country",
    "suppliers": "country",
    "employees": "country",
    "order_headers": "ship_country",
}
