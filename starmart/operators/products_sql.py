"""Plain SQL statements of the published products, for DuckDB over the raw tables."""

from __future__ import annotations

from starmart.operators.warehouse_sql import MERGED_CTES

MONTHLY_SALES_SQL = MERGED_CTES + """
SELECT d.year, d.month, p.category_name, g.country, CAST(sum(f.amount) AS DOUBLE) AS total_sales
FROM facts3 f JOIN d_date d USING (date_sk) JOIN d_product p USING (product_sk)
JOIN d_geography g USING (geography_sk)
WHERE p.category_name IS NOT NULL AND g.country IS NOT NULL
GROUP BY 1, 2, 3, 4"""

EMPLOYEE_PERFORMANCE_SQL = MERGED_CTES + """
, perf AS (
    SELECT d.year, d.quarter, f.employee_sk, count(DISTINCT f.order_id) AS orders,
           sum(CAST(f.amount AS DECIMAL(38,6))) AS sales,
           count(DISTINCT f.product_sk) AS distinct_products,
           count(DISTINCT f.customer_sk) AS distinct_customers
    FROM facts3 f JOIN d_date d USING (date_sk) JOIN d_employee e USING (employee_sk)
    WHERE e.full_name IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT p.year, p.quarter, p.employee_sk, e.full_name, e.title, e.age_at_hire, e.city, e.country,
       p.orders, CAST(p.sales AS DOUBLE) AS total_sales,
       CAST(p.sales AS DOUBLE) / p.orders AS sales_per_order,
       p.distinct_products, p.distinct_customers,
       CAST(rank() OVER (PARTITION BY p.year, p.quarter ORDER BY p.sales DESC) AS INTEGER) AS sales_rank
FROM perf p JOIN d_employee e USING (employee_sk)"""

SHIPPER_LOGISTICS_SQL = MERGED_CTES + """
, lines AS (
    SELECT d.year, d.quarter, s.shipper_sk, s.company_name AS shipper_name, s.phone AS shipper_phone,
           g.country, g.region, g.city, f.order_id, f.freight, f.quantity, f.amount, g.density, g.gdp
    FROM facts3 f JOIN d_date d USING (date_sk) JOIN d_shipper s USING (shipper_sk)
    JOIN d_geography g USING (geography_sk)
    WHERE f.freight > 0 AND s.company_name IS NOT NULL AND g.country IS NOT NULL),
grouped AS (
    SELECT year, quarter, shipper_sk, shipper_name, shipper_phone, country, region, city,
           count(DISTINCT order_id) AS shipments,
           sum(CAST(freight AS DECIMAL(38,6))) AS fr, sum(quantity) AS units,
           sum(CAST(amount AS DECIMAL(38,6))) AS sales, avg(density) AS avg_density,
           avg(gdp) AS avg_gdp
    FROM lines GROUP BY ALL),
pct AS (
    SELECT *, CASE WHEN sales > 0 THEN 100.0 * CAST(fr AS DOUBLE) / CAST(sales AS DOUBLE)
                   ELSE 0.0 END AS freight_pct FROM grouped)
SELECT year, quarter, shipper_sk, shipper_name, shipper_phone, country, region, city, shipments,
       CAST(fr AS DOUBLE) AS total_freight, CAST(fr AS DOUBLE) / shipments AS freight_per_shipment,
       CAST(units AS BIGINT) AS units, CAST(sales AS DOUBLE) AS total_sales, freight_pct,
       avg_density, avg_gdp,
       CAST(rank() OVER (PARTITION BY year, quarter ORDER BY freight_pct) AS INTEGER) AS cost_rank,
       CAST(rank() OVER (PARTITION BY year, quarter ORDER BY units DESC) AS INTEGER) AS volume_rank
FROM pct"""

TOP_PRODUCTS_BY_UNITS_SQL = MERGED_CTES + """
, units AS (
    SELECT d.year, p.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units
    FROM facts3 f JOIN d_date d USING (date_sk) JOIN d_product p USING (product_sk)
    GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY units DESC) AS INTEGER)
               AS product_rank FROM units) WHERE product_rank <= 10"""

PUBLISH_DATA_PRODUCTS_SQL = (
    f"SELECT 'monthly_sales' AS table_name, (SELECT count(*) FROM ({MONTHLY_SALES_SQL})) AS row_count "
    f"UNION ALL SELECT 'employee_performance', (SELECT count(*) FROM ({EMPLOYEE_PERFORMANCE_SQL})) "
    f"UNION ALL SELECT 'shipper_logistics', (SELECT count(*) FROM ({SHIPPER_LOGISTICS_SQL}))")

SALES_DASHBOARD_SQL = MERGED_CTES + """
, sales AS (
    SELECT CAST(date_trunc('month', strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d')) AS DATE) AS month, p.category_name, g.country,
           s.company_name AS shipper_name, f.order_id, c.customer_id, f.quantity, f.amount
    FROM facts3 f LEFT JOIN d_product p USING (product_sk) LEFT JOIN d_geography g USING (geography_sk)
    LEFT JOIN d_shipper s USING (shipper_sk) LEFT JOIN dim3 c USING (customer_sk))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category_name) = 0 THEN 'category_name' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(shipper_name) = 0 THEN 'shipper_name' END) AS axes,
       month, category_name, country, shipper_name, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_sales
FROM sales GROUP BY CUBE (month, category_name, country, shipper_name)"""
