"""Small extracts of the retail tables whose rows belong together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.files import write_single_file
from orchard.sources.tables import read_tables
from orchard.sources.workspace import work_dir

# Extracted tables, each with the column that its rows are counted by.
KEY_COLUMNS = {
    "order_headers": "order_number", "order_lines": "order_number", "tenders": "order_number", "order_log": "order_number", "payments": "approval_code",
    "products": "sku", "locations": "location", "stock": "location", "transfers": "location", "assortment": "location",
}


def chosen_orders(headers: DataFrame, lines: DataFrame, n: int, path: str) -> DataFrame:
    """The ``n`` orders with the smallest SHA-256 of their number, the same ones
    on every run, and all earlier orders that their lines refer to, directly or
    through others. Each step looks only at the orders found last."""
    spark = headers.sparkSession
    orders = headers.select("order_number").distinct()
    found = orders.orderBy(F.sha2("order_number", 256), "order_number").limit(n)
    step = 0
    while True:
        found.write.parquet(f"{path}/step={step}")
        chosen = spark.read.parquet(path).select("order_number")
        last = spark.read.parquet(f"{path}/step={step}")
        if last.isEmpty():
            return chosen
        named = lines.join(last, "order_number", "left_semi").select(F.col("original_order_number").alias("order_number")).distinct()
        found, step = named.join(orders, "order_number", "left_semi").join(chosen, "order_number", "left_anti"), step + 1


def linked_rows(tables: dict[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table that belong to ``orders``, repeats included.

    A payment belongs to an order with its approval code and store, a product to
    one with its sku, a location to one of that store, and a row of stock,
    transfers or assortment to one of that store with that sku. Numbers are
    compared with texts by their decimal form."""
    of_order = {name: tables[name].join(orders, "order_number", "left_semi") for name in ("order_headers", "order_lines", "tenders", "order_log")}
    stores = of_order["order_headers"].select("order_number", "store").distinct()
    skus = of_order["order_lines"].select("order_number", F.col("sku").alias("order_sku")).distinct()
    codes = stores.join(of_order["tenders"].select("order_number", "approval_code"), "order_number").select("approval_code", "store").distinct()
    stocked = stores.join(skus, "order_number").select("store", "order_sku").distinct()
    placed = {
        name: tables[name].join(stocked, (F.col("location").cast("string") == F.col("store")) & (F.col("sku").cast("string") == F.col("order_sku")), "left_semi")
        for name in ("stock", "transfers", "assortment")
    }
    return of_order | placed | {
        "payments": tables["payments"].join(codes, ["approval_code", "store"], "left_semi"),
        "products": tables["products"].join(skus, F.col("sku") == F.col("order_sku"), "left_semi"),
        "locations": tables["locations"].join(stores, F.col("location").cast("string") == F.col("store"), "left_semi"),
    }


def write_linked_extracts(spark: SparkSession, tables: dict[str, DataFrame], n: int, out: str) -> DataFrame:
    """Extract ``n`` orders and all that belongs to them, one file per table
    under ``out``, replacing earlier extracts. Returns the rows written per
    table_name and key_value."""
    orders = chosen_orders(tables["order_headers"], tables["order_lines"], n, work_dir(spark, "extract-orders"))
    counts = []
    for name, rows in linked_rows(tables, orders).items():
        write_single_file(rows.select(tables[name].columns), f"{out}/{name}")
        key = F.col(KEY_COLUMNS[name]).cast("string").alias("key_value")
        counts.append(spark.read.parquet(f"{out}/{name}").groupBy(F.lit(name).alias("table_name"), key).agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def linked_extracts(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """An extract of a thousand orders over ten tables."""
    return write_linked_extracts(spark, read_tables(spark, root, *KEY_COLUMNS), n, work_dir(spark, "linked-extracts"))


_PART = "SELECT '{0}' AS table_name, {1}::VARCHAR AS key_value, count(*) AS row_count FROM {0} WHERE {2} GROUP BY ALL"
_OF_ORDER = "order_number IN (SELECT o FROM kept)"
_STOCKED = "(location::VARCHAR, sku::VARCHAR) IN (SELECT h.store, l.sku FROM h JOIN l USING (order_number) WHERE l.sku IS NOT NULL)"

LINKED_EXTRACTS_SQL = """
WITH RECURSIVE kept(o) AS (
  (SELECT order_number FROM (SELECT DISTINCT order_number FROM order_headers) ORDER BY sha256(order_number) LIMIT 1000)
  UNION
  SELECT l.original_order_number FROM kept JOIN order_lines l ON l.order_number = kept.o JOIN order_headers h ON h.order_number = l.original_order_number
),
h AS (SELECT DISTINCT order_number, store FROM order_headers WHERE order_number IN (SELECT o FROM kept)),
l AS (SELECT DISTINCT order_number, sku FROM order_lines WHERE order_number IN (SELECT o FROM kept))
""" + " UNION ALL ".join(_PART.format(name, key, {
    "payments": "(approval_code, store) IN (SELECT t.approval_code, h.store FROM h JOIN tenders t USING (order_number) WHERE t.approval_code IS NOT NULL)",
    "products": "sku IN (SELECT sku FROM l WHERE sku IS NOT NULL)", "locations": "location::VARCHAR IN (SELECT store FROM h)",
    "stock": _STOCKED, "transfers": _STOCKED, "assortment": _STOCKED,
}.get(name, _OF_ORDER)) for name, key in KEY_COLUMNS.items())
