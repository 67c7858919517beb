"""Margins from order tables that are stored for joining."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.aggregates import latest_per_key
from orchard.sources.catalog import create_database, save_bucketed, sql_over_views
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir

BUCKETS = 16

_MARGIN = """
WITH sold AS (
  SELECT w.country, l.sku, p.unit_cost, sum(cast(round(l.units, 2) AS decimal(12,2))) AS units, sum(cast(round(l.line_total, 2) AS decimal(12,2))) AS revenue
  FROM {lines} l, {headers} h, {locations} w, {products} p
  WHERE l.order_number = h.order_number AND h.store = w.code AND l.sku = p.sku
  GROUP BY w.country, l.sku, p.unit_cost
)
SELECT country, sku, cast(units AS decimal(22,2)) AS units, cast(revenue AS decimal(22,2)) AS revenue,
       cast(units * unit_cost AS decimal(35,6)) AS cost, cast(revenue - units * unit_cost AS decimal(36,6)) AS margin
FROM sold"""


def save_order_tables(spark: SparkSession, headers: DataFrame, lines: DataFrame, database: str, buckets: int = BUCKETS) -> tuple[str, str]:
    """Save the latest header of every order and the distinct lines as tables
    bucketed by order number, with column statistics. Joins and groupings by order
    number then need no shuffle, and the optimizer can order joins by size."""
    latest = latest_per_key(headers, ["order_number"], "updated_ts")
    names = f"{database}.order_headers", f"{database}.order_lines"
    for name, rows in zip(names, (latest, lines.distinct())):
        save_bucketed(rows, name, ["order_number"], buckets)
    return names


def margins(spark: SparkSession, headers: str, lines: str, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per country and product, from the saved
    tables ``headers`` and ``lines``. Returns count as negative sales; lines
    without a header, a listed store or a listed product are left out."""
    stores = locations.select(F.col("location").cast("string").alias("code"), "country").distinct()
    return sql_over_views(spark, _MARGIN, lines=spark.table(lines), headers=spark.table(headers), locations=stores, products=products.select("sku", "unit_cost").distinct())


def gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """Save the order tables and report margins from them."""
    database = f"orders_{uuid4().hex[:12]}"
    create_database(spark, database, work_dir(spark, database))
    names = save_order_tables(spark, read_table(spark, root, "order_headers"), read_table(spark, root, "order_lines"), database)
    return margins(spark, *names, read_table(spark, root, "locations"), read_table(spark, root, "products"))


GROSS_MARGIN_SQL = """
WITH h AS (SELECT DISTINCT order_number, store FROM order_headers QUALIFY updated_ts = max(updated_ts) OVER (PARTITION BY order_number)),
g AS (
  SELECT w.country, l.sku, p.unit_cost, sum(round(l.units::DECIMAL(18,6), 2)::DECIMAL(12,2)) AS units, sum(round(l.line_total::DECIMAL(18,6), 2)::DECIMAL(12,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN h USING (order_number) JOIN locations w ON w.location::VARCHAR = h.store
  JOIN (SELECT DISTINCT sku, unit_cost FROM products) p ON p.sku = l.sku GROUP BY ALL
)
SELECT country, sku, units, revenue, units * unit_cost AS cost, revenue - units * unit_cost AS margin FROM g
"""
