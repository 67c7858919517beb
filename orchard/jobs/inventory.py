"""Inventory jobs over a folder of stock, locations, transfers, products,
assortment and order tables.

``inventory_snapshot_job`` is the daily snapshot job: it reads the prior
snapshot from its own output and replaces one business date of a table
partitioned by date. The other jobs expose its steps and the stock checks
and refresh jobs around it. ``*_SQL`` constants state results in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import nonzero_any
from orchard.operators import quality
from orchard.operators.quality import compare_tables, diff_tables
from orchard.operators.windows import fill_date_gaps, global_row_number
from orchard.plans import inventory as plan
from orchard.sources.files import read_or_empty, write_partitioned_files
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir

AS_OF = dt.date(2026, 5, 29)

STOCK_COLUMNS = [
    "business_date", "company", "location", "sku", "on_hand", "damaged", "lost", "reserve_merchandise",
    "reserve_picking", "ending_cost", "unit_retail",
]

# Columns of one date's partition of the snapshot table (the date is the folder).
PRIOR_SCHEMA = (
    "location bigint, sku int, available_units int, damaged_units int, lost_units int, ending_units int, "
    "reserve_merchandise int, reserve_picking int, ending_cost decimal(17,3), unit_retail decimal(17,3), "
    "ending_retail decimal(17,3), in_transit_quantity int, transfer_quantity int, store_order_quantity int, "
    "unit_cost decimal(17,3), net_vendor_cost decimal(17,3), on_order_units int, on_order_cost decimal(15,3), "
    "on_order_retail decimal(15,3), opening_cost decimal(17,3), opening_retail decimal(17,3), opening_units int, "
    "created_at timestamp"
)


def inputs_of(spark: SparkSession, root: str) -> plan.InventoryInputs:
    return plan.InventoryInputs(
        stock=read_table(spark, root, "stock"),
        locations=read_table(spark, root, "locations"),
        transfers=read_table(spark, root, "transfers"),
        products=read_table(spark, root, "products"),
    )


def inventory_snapshot_job(spark: SparkSession, inputs: plan.InventoryInputs, as_of: dt.date, output_path: str,
                           lag_days: int = 2) -> DataFrame:
    """Write the snapshot of business date ``as_of - 1`` into the table at
    ``output_path`` (partitioned by business_date, only that date replaced)
    and return that date's rows as written.

    The opening balance comes from the table's own partition for
    ``as_of - lag_days``; a missing partition gives null openings. The prior
    partition is read by its own folder, so the write never overwrites what
    the job reads, and a rerun for the same date gives the same rows."""
    day = as_of - dt.timedelta(days=1)
    prior_day = as_of - dt.timedelta(days=lag_days)
    prior = read_or_empty(spark, f"{output_path}/business_date={prior_day.isoformat()}", PRIOR_SCHEMA)
    snap = plan.inventory_snapshot(inputs, day, prior)
    snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("business_date").parquet(
        output_path
    )
    return spark.read.parquet(output_path).filter(F.col("business_date") == F.lit(day)).select(*plan.SNAPSHOT_COLUMNS)


def snapshot_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF, lag_days: int = 2) -> tuple[str, DataFrame]:
    """Run the snapshot job for the dates needed by ``as_of`` in date order
    (the opening date first, then the day before ``as_of``) into a fresh
    table; returns the table path and the rows of the last date."""
    out = work_dir(spark, "inventory-snapshot")
    inputs = inputs_of(spark, root)
    inventory_snapshot_job(spark, inputs, as_of - dt.timedelta(days=lag_days - 1), out, lag_days)
    return out, inventory_snapshot_job(spark, inputs, as_of, out, lag_days)


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot of 2026-05-28, with openings from the job's own
    snapshot of 2026-05-27."""
    return snapshot_table(spark, root)[1]


def opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """Opening cost, retail and units of each stock row of 2026-05-28."""
    return inventory_snapshot(spark, root).select(
        "business_date", "location", "sku", "opening_cost", "opening_retail", "opening_units"
    )


def in_transit_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Quantity in transit per stock key."""
    return plan.in_transit_quantity(read_table(spark, root, "transfers"))


def transfer_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Other status-2 transfer quantity per stock key."""
    return plan.transfer_quantity(read_table(spark, root, "transfers"))


def vendor_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Unit cost per stock key from the product master."""
    return plan.vendor_unit_cost(read_table(spark, root, "stock"), read_table(spark, root, "products"))


def active_assortment(spark: SparkSession, root: str) -> DataFrame:
    """Active (location, sku) pairs of the plan processed on 2026-05-28."""
    return plan.active_assortment(read_table(spark, root, "assortment"), AS_OF)


def _flags(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    snap = inventory_snapshot(spark, root)
    active = plan.active_assortment(read_table(spark, root, "assortment"), AS_OF)
    selling = plan.selling_locations(read_table(spark, root, "order_headers"), read_table(spark, root, "order_lines"), AS_OF)
    return snap, plan.stock_flags(snap, active, selling)


def stock_flags(spark: SparkSession, root: str) -> DataFrame:
    """Active, has-inventory and has-supply flags of the snapshot rows."""
    return _flags(spark, root)[1]


def dc_pool(spark: SparkSession, root: str) -> DataFrame:
    """Pooled availability of online distribution centres sharing a name."""
    return plan.dc_pool(inventory_snapshot(spark, root), read_table(spark, root, "locations"))


def stock_flags_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Flags with pooled centre stock applied to each pool's lowest location."""
    snap, flags = _flags(spark, root)
    return plan.stock_flags_pooled(flags, plan.dc_pool(snap, read_table(spark, root, "locations")))


def flagged_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pooled flag rows with at least one flag set."""
    f = stock_flags_pooled(spark, root)
    return f.filter(nonzero_any(["active_flag", "inventory_flag", "sales_flag"]))


def row_count_gate(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Whether more than ``threshold`` stock rows are dated 2026-05-28."""
    stock = read_table(spark, root, "stock")
    return quality.row_count_gate(stock, F.col("business_date") == F.lit(dt.date(2026, 5, 28)), threshold)


def assortment_refresh_job(spark: SparkSession, assortment: DataFrame, as_of: dt.date, target: str,
                           minimum: int = 100) -> DataFrame:
    """Restamp every assortment row to ``as_of - 1``, check that more than
    ``minimum`` rows carry that date, then overwrite ``target``, which may be
    the table that was read: the rows are first staged in shared storage. A
    failed gate raises :class:`~orchard.operators.quality.GateFailed` and
    leaves ``target`` as it was. Returns the table as written."""
    day = as_of - dt.timedelta(days=1)
    out = plan.restamp(assortment.select("location", "sku", "buyer_class", "processing_date"), "processing_date", day)
    staged = work_dir(spark, "assortment-stage")
    out.write.parquet(staged)
    out = spark.read.parquet(staged)
    quality.require_gate(quality.row_count_gate(out, F.col("processing_date") == F.lit(day), minimum))
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def assortment_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The assortment plan restamped to 2026-05-28 and written to a table."""
    return assortment_refresh_job(spark, read_table(spark, root, "assortment"), AS_OF, work_dir(spark, "assortment"))


def stock_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Daily on-hand series per stock key, gaps filled forward."""
    stock = read_table(spark, root, "stock").distinct().select(*plan.STOCK_KEY, "business_date", "on_hand")
    return fill_date_gaps(stock, "business_date", ["on_hand"], plan.STOCK_KEY)


# Measures compared between two stock snapshots besides the location and sku.
SNAPSHOT_MEASURES = [
    "company", "on_hand", "damaged", "lost", "reserve_merchandise", "reserve_picking", "ending_cost", "unit_retail",
]


def compare_snapshots(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Row counts of the 2026-05-27 and 2026-05-28 stock and the number of
    pairs equal on location, sku and the measures."""
    stock = read_table(spark, root, "stock").distinct()
    old = stock.filter(F.col("business_date") == F.lit(dt.date(2026, 5, 27)))
    new = stock.filter(F.col("business_date") == F.lit(dt.date(2026, 5, 28)))
    return compare_tables(old, new, ["location", "sku"], SNAPSHOT_MEASURES, strict=strict)


def stock_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stock rows numbered 1..n by date, company, location, sku."""
    keys = ["business_date", "company", "location", "sku"]
    distinct = read_table(spark, root, "stock").distinct().select(*keys)
    return global_row_number(distinct, keys)


def stock_partitioned_write(spark: SparkSession, root: str, files_per_date: int = 2) -> DataFrame:
    """Stock written partitioned by business date and read back."""
    path = work_dir(spark, "stock-by-date")
    write_partitioned_files(read_table(spark, root, "stock"), path, "business_date", files_per_date)
    return spark.read.parquet(path).select(*STOCK_COLUMNS)


def snapshot_restamp_job(spark: SparkSession, snapshot: DataFrame, as_of: dt.date, target: str, n: int = 1000) -> DataFrame:
    """Restamp a snapshot to ``as_of - 1`` and add ``min(n, rows)`` of its
    rows back-dated to ``as_of - 2``, written partitioned by business date
    (only the dates written are replaced) with all its columns. Returns the
    keys and unit counts of the written dates."""
    cols = ["business_date", "location", "sku", "available_units", "ending_units", "in_transit_quantity"]
    base = plan.restamp(snapshot, "business_date", as_of - dt.timedelta(days=1))
    copy = plan.restamp(base.limit(n), "business_date", as_of - dt.timedelta(days=2))
    out = base.unionByName(copy)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("business_date").parquet(target)
    written = [as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)]
    return spark.read.parquet(target).filter(F.col("business_date").isin(*written)).select(*cols)


def snapshot_restamp(spark: SparkSession, root: str) -> DataFrame:
    """The 2026-05-28 snapshot restamped with a capped back-dated copy."""
    return snapshot_restamp_job(spark, inventory_snapshot(spark, root), AS_OF, work_dir(spark, "restamp"))


_SNAPSHOT_CTE = """
s AS (SELECT DISTINCT * FROM stock WHERE business_date = DATE '2026-05-28'),
pr AS (SELECT DISTINCT * FROM stock WHERE business_date = DATE '2026-05-27'),
t AS (SELECT company, location, sku,
             sum(coalesce(quantity, 0)) FILTER (WHERE type = '08') AS in_transit_quantity,
             sum(coalesce(quantity, 0)) FILTER (WHERE type <> '08') AS transfer_quantity
      FROM (SELECT DISTINCT * FROM transfers) WHERE status = '2' AND type IS NOT NULL GROUP BY 1, 2, 3),
pc AS (SELECT sku, round(sum(coalesce(unit_cost, 0)), 3)::DECIMAL(17,3) AS unit_cost
       FROM (SELECT DISTINCT sku, unit_cost FROM products) GROUP BY 1),
snap AS (
  SELECT s.business_date, s.location, s.sku,
         CASE WHEN coalesce(lo.is_inventory = 'Y' AND lo.country = 'US' AND lo.is_sales = 'N' AND lo.is_damage = 'N',
                            false)
              THEN s.on_hand - s.damaged - s.lost - s.reserve_merchandise - s.reserve_picking
              ELSE s.on_hand - s.damaged - s.lost END AS available_units,
         s.damaged AS damaged_units, s.lost AS lost_units, s.on_hand AS ending_units, s.reserve_merchandise,
         s.reserve_picking, s.ending_cost::DECIMAL(17,3) AS ending_cost, s.unit_retail::DECIMAL(17,3) AS unit_retail,
         (s.on_hand * s.unit_retail)::DECIMAL(17,3) AS ending_retail,
         coalesce(t.in_transit_quantity, 0)::INTEGER AS in_transit_quantity,
         coalesce(t.transfer_quantity, 0)::INTEGER AS transfer_quantity, 0 AS store_order_quantity,
         coalesce(pc.unit_cost, 0)::DECIMAL(17,3) AS unit_cost,
         (coalesce(s.on_hand, 0) * coalesce(pc.unit_cost, 0))::DECIMAL(17,3) AS net_vendor_cost,
         0 AS on_order_units, 0::DECIMAL(15,3) AS on_order_cost, 0::DECIMAL(15,3) AS on_order_retail,
         pr.ending_cost::DECIMAL(17,3) AS opening_cost, (pr.on_hand * pr.unit_retail)::DECIMAL(17,3) AS opening_retail,
         pr.on_hand AS opening_units
  FROM s LEFT JOIN locations lo ON lo.location = s.location
         LEFT JOIN t ON t.company = s.company AND t.location = s.location AND t.sku = s.sku
         LEFT JOIN pc ON pc.sku = CAST(s.sku AS VARCHAR)
         LEFT JOIN pr ON pr.location = s.location AND pr.sku = s.sku
)
"""

INVENTORY_SNAPSHOT_SQL = "WITH " + _SNAPSHOT_CTE + " SELECT * FROM snap"

OPENING_BALANCE_SQL = (
    "WITH " + _SNAPSHOT_CTE + " SELECT business_date, location, sku, opening_cost, opening_retail, opening_units FROM snap"
)

IN_TRANSIT_QUANTITY_SQL = """
SELECT company, location, sku, sum(coalesce(quantity, 0))::BIGINT AS in_transit_quantity
FROM (SELECT DISTINCT * FROM transfers) WHERE status = '2' AND type = '08' GROUP BY 1, 2, 3
"""

TRANSFER_QUANTITY_SQL = """
SELECT company, location, sku, sum(coalesce(quantity, 0))::BIGINT AS transfer_quantity
FROM (SELECT DISTINCT * FROM transfers) WHERE status = '2' AND type <> '08' GROUP BY 1, 2, 3
"""

VENDOR_UNIT_COST_SQL = """
WITH k AS (SELECT DISTINCT company, location, sku FROM stock),
     pc AS (SELECT sku, round(sum(coalesce(unit_cost, 0)), 3)::DECIMAL(17,3) AS unit_cost
            FROM (SELECT DISTINCT sku, unit_cost FROM products) GROUP BY 1)
SELECT k.company, k.location, k.sku, coalesce(pc.unit_cost, 0)::DECIMAL(17,3) AS unit_cost
FROM k LEFT JOIN pc ON pc.sku = CAST(k.sku AS VARCHAR)
"""

_ACTIVE_CTE = """
aa AS (
  SELECT DISTINCT CAST(CASE location WHEN 701 THEN 700 WHEN 801 THEN 800 WHEN 1001 THEN 1000 WHEN 1021 THEN 1020
                         WHEN 750 THEN 960 WHEN 1050 THEN 1060 ELSE location END AS BIGINT) AS location, sku
  FROM assortment WHERE buyer_class IN ('R', 'W', 'M') AND processing_date = DATE '2026-05-28'
)
"""

ACTIVE_ASSORTMENT_SQL = "WITH " + _ACTIVE_CTE + " SELECT * FROM aa"

FLAGS_CTE = _SNAPSHOT_CTE + "," + _ACTIVE_CTE + """,
hv AS (SELECT * FROM (SELECT DISTINCT * FROM order_headers)
       QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_ts DESC) = 1),
sold AS (SELECT DISTINCT store FROM hv
         WHERE CAST(transaction_ts AS DATE) BETWEEN DATE '2026-05-22' AND DATE '2026-05-28'
           AND order_number IN (SELECT order_number FROM order_lines WHERE transaction_type = 'S')),
act AS (SELECT location, sku FROM aa WHERE CAST(location AS VARCHAR) IN (SELECT store FROM sold)),
fl AS (
  SELECT snap.business_date, snap.location, snap.sku, snap.available_units, snap.in_transit_quantity,
         CASE WHEN a.location IS NOT NULL THEN 1 ELSE 0 END AS active_flag,
         CASE WHEN a.location IS NOT NULL AND snap.available_units >= 2 THEN 1 ELSE 0 END AS inventory_flag,
         CASE WHEN a.location IS NOT NULL AND snap.available_units + snap.in_transit_quantity >= 2 THEN 1 ELSE 0 END
           AS sales_flag
  FROM snap LEFT JOIN act a ON a.location = snap.location AND a.sku = snap.sku
),
pool AS (
  SELECT snap.business_date, snap.sku, lo.dc_name, min(snap.location) AS pool_location,
         sum(snap.available_units)::BIGINT AS available_sum, sum(snap.in_transit_quantity)::BIGINT AS in_transit_sum
  FROM snap JOIN locations lo ON lo.location = snap.location
  WHERE lo.is_online = 'Y' AND lo.is_damage = 'N' AND lo.dc_name IS NOT NULL AND lo.dc_name NOT IN ('', 'null')
  GROUP BY 1, 2, 3
),
pooled AS (
  SELECT fl.business_date, fl.location, fl.sku, fl.active_flag,
         CASE WHEN p.pool_location IS NULL THEN fl.inventory_flag
              WHEN p.available_sum IS NULL THEN NULL
              WHEN p.available_sum >= 2 THEN 1 ELSE 0 END AS inventory_flag,
         CASE WHEN p.pool_location IS NULL THEN fl.sales_flag
              WHEN p.available_sum + p.in_transit_sum IS NULL THEN NULL
              WHEN p.available_sum + p.in_transit_sum >= 2 THEN 1 ELSE 0 END AS sales_flag
  FROM fl LEFT JOIN pool p ON p.business_date = fl.business_date AND p.pool_location = fl.location AND p.sku = fl.sku
)
"""

STOCK_FLAGS_SQL = "WITH " + FLAGS_CTE + " SELECT * FROM fl"

DC_POOL_SQL = "WITH " + FLAGS_CTE + " SELECT * FROM pool"

STOCK_FLAGS_POOLED_SQL = "WITH " + FLAGS_CTE + " SELECT * FROM pooled"

FLAGGED_STOCK_ROWS_SQL = (
    "WITH " + FLAGS_CTE + """ SELECT * FROM pooled
    WHERE coalesce(active_flag, 0) <> 0 OR coalesce(inventory_flag, 0) <> 0 OR coalesce(sales_flag, 0) <> 0"""
)

ROW_COUNT_GATE_SQL = """
SELECT count(*) FILTER (WHERE business_date = DATE '2026-05-28') AS qualifying, 100::BIGINT AS threshold,
       count(*) FILTER (WHERE business_date = DATE '2026-05-28') > 100 AS passed
FROM stock
"""

ASSORTMENT_REFRESH_SQL = "SELECT location, sku, buyer_class, DATE '2026-05-28' AS processing_date FROM assortment"

STOCK_GAP_FILL_SQL = """
WITH d AS (SELECT DISTINCT company, location, sku, business_date, on_hand FROM (SELECT DISTINCT * FROM stock)),
     s AS (SELECT company, location, sku,
                  CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE)
                    AS business_date
           FROM d GROUP BY 1, 2, 3)
SELECT s.company, s.location, s.sku, s.business_date,
       last_value(d.on_hand IGNORE NULLS) OVER (PARTITION BY s.company, s.location, s.sku ORDER BY s.business_date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS on_hand,
       d.business_date IS NULL AS filled
FROM s LEFT JOIN d USING (company, location, sku, business_date)
"""

COMPARE_SNAPSHOTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock WHERE business_date = DATE '2026-05-27'),
     n AS (SELECT DISTINCT * FROM stock WHERE business_date = DATE '2026-05-28')
SELECT (SELECT count(*) FROM o) AS old_rows, (SELECT count(*) FROM n) AS new_rows,
       (SELECT count(*) FROM o JOIN n ON o.location IS NOT DISTINCT FROM n.location
          AND o.sku IS NOT DISTINCT FROM n.sku AND o.company IS NOT DISTINCT FROM n.company
          AND o.on_hand IS NOT DISTINCT FROM n.on_hand AND o.damaged IS NOT DISTINCT FROM n.damaged
          AND o.lost IS NOT DISTINCT FROM n.lost AND o.reserve_merchandise IS NOT DISTINCT FROM n.reserve_merchandise
          AND o.reserve_picking IS NOT DISTINCT FROM n.reserve_picking
          AND o.ending_cost IS NOT DISTINCT FROM n.ending_cost
          AND o.unit_retail IS NOT DISTINCT FROM n.unit_retail) AS equal_pairs
"""

STOCK_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY business_date, company, location, sku) AS row_number,
       business_date, company, location, sku
FROM (SELECT DISTINCT business_date, company, location, sku FROM (SELECT DISTINCT * FROM stock))
"""

STOCK_PARTITIONED_WRITE_SQL = "SELECT * FROM stock"


# Stock measures followed from one day to the next.
DAY_CHANGE_MEASURES = ["on_hand", "damaged", "lost", "ending_cost", "unit_retail"]


def stock_day_changes(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 5, 28)) -> DataFrame:
    """Stock positions of ``day`` against the day before, per company,
    location and SKU: added, removed, changed or unchanged, with the old and
    new on-hand, damaged, lost, ending cost and unit retail."""
    stock = read_table(spark, root, "stock")
    keys = ["company", "location", "sku"]

    def on(d: dt.date) -> DataFrame:
        return stock.filter(F.col("business_date") == F.lit(d)).select(*keys, *DAY_CHANGE_MEASURES).distinct()

    return diff_tables(on(day - dt.timedelta(days=1)), on(day), keys, DAY_CHANGE_MEASURES)


STOCK_DAY_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT company, location, sku, on_hand, damaged, lost, ending_cost, unit_retail
           FROM stock WHERE business_date = DATE '2026-05-27'),
     n AS (SELECT DISTINCT company, location, sku, on_hand, damaged, lost, ending_cost, unit_retail
           FROM stock WHERE business_date = DATE '2026-05-28')
SELECT coalesce(o.company, n.company) AS company, coalesce(o.location, n.location) AS location,
       coalesce(o.sku, n.sku) AS sku,
       CASE WHEN o.company IS NULL THEN 'added' WHEN n.company IS NULL THEN 'removed'
            WHEN o.on_hand IS NOT DISTINCT FROM n.on_hand AND o.damaged IS NOT DISTINCT FROM n.damaged
             AND o.lost IS NOT DISTINCT FROM n.lost AND o.ending_cost IS NOT DISTINCT FROM n.ending_cost
             AND o.unit_retail IS NOT DISTINCT FROM n.unit_retail THEN 'unchanged'
            ELSE 'changed' END AS change,
       o.on_hand AS old_on_hand, o.damaged AS old_damaged, o.lost AS old_lost, o.ending_cost AS old_ending_cost,
       o.unit_retail AS old_unit_retail, n.on_hand AS new_on_hand, n.damaged AS new_damaged, n.lost AS new_lost,
       n.ending_cost AS new_ending_cost, n.unit_retail AS new_unit_retail
FROM o FULL OUTER JOIN n ON o.company = n.company AND o.location = n.location AND o.sku = n.sku
"""
