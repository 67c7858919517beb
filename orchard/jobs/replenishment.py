"""A week's replenishment of the stores from the distribution centres."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.jobs.inventory import AS_OF, FLAGS_CTE, inventory_snapshot
from orchard.operators.aggregates import latest_per_key
from orchard.plans import inventory as plan
from orchard.sources.tables import read_tables

_TABLES = ("assortment", "locations", "order_headers", "order_lines")


def sold_units(headers: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Units sold per store and SKU, both as text, in the ``days`` before
    ``as_of``. An order's latest header says where and when."""
    latest = latest_per_key(headers.select("order_number", "store", "transaction_ts", "updated_ts"), ["order_number"], "updated_ts")
    recent = latest.filter(F.to_date("transaction_ts").between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))
    sales = lines.filter("transaction_type = 'S' AND sku IS NOT NULL").distinct()
    return sales.join(recent.select("order_number", "store"), "order_number").groupBy("store", F.col("sku").alias("sku_code")).agg(F.sum("units").alias("sold_units"))


def plan_replenishment(active: DataFrame, locations: DataFrame, snapshot: DataFrame, sold: DataFrame) -> DataFrame:
    """What every store position of the active assortment needs, and what it gets.

    A position needs what it sold beyond what it has or is on its way. The pooled
    centres' available units of a SKU are given to the stores in falling order of
    need, to the lower location first if they need the same, until none are left."""
    stores = locations.filter("is_sales = 'Y'").select("location").distinct()
    zero = lambda column: F.coalesce(F.col(column), F.lit(0))
    stock = snapshot.groupBy("location", "sku").agg(F.sum((zero("available_units") + zero("in_transit_quantity")).cast("bigint")).alias("stock_units"))
    supply = plan.dc_pool(snapshot, locations).groupBy("sku").agg(F.sum(F.greatest(zero("available_sum"), F.lit(0))).alias("supply"))
    positions = active.join(stores, "location", "left_semi").join(stock, ["location", "sku"], "left")
    positions = positions.join(sold, (F.col("location").cast("string") == F.col("store")) & (F.col("sku").cast("string") == F.col("sku_code")), "left")
    needs = positions.select("location", "sku", F.coalesce("sold_units", F.lit(0.0)).alias("sold_units"), zero("stock_units").alias("stock_units"))
    needs = needs.withColumn("needed_units", F.greatest(F.col("sold_units") - F.col("stock_units"), F.lit(0.0)))
    # A SKU has at most one position per store.
    served = Window.partitionBy("sku").orderBy(F.desc("needed_units"), "location").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(zero("supply") - F.coalesce(F.sum("needed_units").over(served), F.lit(0.0)), F.lit(0.0))
    return needs.join(supply, "sku", "left").select(
        "location", "sku", "sold_units", "stock_units", "needed_units", F.least(F.col("needed_units"), left).alias("allocated_units")
    )


def replenishment_plan(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The plan for the week that starts on the run date."""
    t = read_tables(spark, root, *_TABLES)
    active = plan.active_assortment(t["assortment"], as_of)
    return plan_replenishment(active, t["locations"], inventory_snapshot(spark, root), sold_units(t["order_headers"], t["order_lines"], as_of))


REPLENISHMENT_PLAN_SQL = "WITH " + FLAGS_CTE + """,
units AS (
  SELECT hv.store, l.sku, sum(l.units) AS sold_units FROM (SELECT DISTINCT * FROM order_lines WHERE transaction_type = 'S') l JOIN hv USING (order_number)
  WHERE hv.transaction_ts::DATE BETWEEN DATE '2026-05-22' AND DATE '2026-05-28' GROUP BY ALL
),
held AS (SELECT location, sku, sum(coalesce(available_units, 0) + coalesce(in_transit_quantity, 0))::BIGINT AS stock_units FROM snap GROUP BY ALL),
supply AS (SELECT sku, sum(greatest(coalesce(available_sum, 0), 0)) AS supply FROM pool GROUP BY sku),
needs AS (
  SELECT aa.location, aa.sku, coalesce(u.sold_units, 0)::DOUBLE AS sold_units, coalesce(held.stock_units, 0) AS stock_units,
         greatest(coalesce(u.sold_units, 0) - coalesce(held.stock_units, 0), 0)::DOUBLE AS needed_units
  FROM aa LEFT JOIN held USING (location, sku) LEFT JOIN units u ON u.store = aa.location::VARCHAR AND u.sku = aa.sku::VARCHAR
  WHERE aa.location IN (SELECT location FROM locations WHERE is_sales = 'Y')
)
SELECT needs.*, least(needed_units, greatest(coalesce(supply, 0) - (sum(needed_units) OVER w - needed_units), 0))::DOUBLE AS allocated_units
FROM needs LEFT JOIN supply USING (sku) WINDOW w AS (PARTITION BY sku ORDER BY needed_units DESC, location)
"""
