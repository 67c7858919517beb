"""Daily inventory snapshot and stock flags.

The snapshot has one row per stock position (business date, company,
location, SKU) with availability, transfer quantities, costs and the opening
balance taken from the job's own earlier snapshot. Every side input is
reduced to one row per join key before it meets the stock rows: transfers
to one row per stock key (both transfer kinds in one pass), costs to one row
per SKU, locations are unique, the prior snapshot to one row per location
and SKU. The snapshot therefore has exactly as many rows as the stock it
reads, whatever repeats the feeds carry.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import flag, is_present, remap_values
from orchard.operators.aggregates import latest_per_key

STOCK_KEY = ["company", "location", "sku"]

# Retired locations and the locations that took over their stock.
LOCATION_SUCCESSORS = {701: 700, 801: 800, 1001: 1000, 1021: 1020, 750: 960, 1050: 1060}

# Buyer classes of the active assortment (exact, upper case).
ACTIVE_BUYER_CLASSES = ("R", "W", "M")

SNAPSHOT_COLUMNS = [
    "business_date", "location", "sku", "available_units", "damaged_units", "lost_units", "ending_units",
    "reserve_merchandise", "reserve_picking", "ending_cost", "unit_retail", "ending_retail", "in_transit_quantity",
    "transfer_quantity", "store_order_quantity", "unit_cost", "net_vendor_cost", "on_order_units", "on_order_cost",
    "on_order_retail", "opening_cost", "opening_retail", "opening_units", "created_at",
]

MONEY = "decimal(17,3)"
ON_ORDER_MONEY = "decimal(15,3)"


@dataclass(frozen=True)
class InventoryInputs:
    """Feeds of the snapshot job, as delivered."""

    stock: DataFrame
    locations: DataFrame
    transfers: DataFrame
    products: DataFrame


def _date(d: dt.date | str) -> Column:
    return F.lit(d).cast("date")


def transfer_quantities(transfers: DataFrame) -> DataFrame:
    """In-transit (status '2', type '08') and other (status '2', any other
    non-null type) quantities per stock key, from one pass over distinct
    transfer rows. A null quantity counts 0; a null status or type is in
    neither sum. Keys with no status-2 transfer of either kind are absent."""
    t = transfers.distinct().filter((F.col("status") == "2") & F.col("type").isNotNull())
    q = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    in_transit = F.col("type") == "08"
    return t.groupBy(*STOCK_KEY).agg(
        F.sum(F.when(in_transit, q)).alias("in_transit_quantity"),
        F.sum(F.when(~in_transit, q)).alias("transfer_quantity"),
    )


def in_transit_quantity(transfers: DataFrame) -> DataFrame:
    """Quantity in transit per stock key."""
    return (
        transfer_quantities(transfers)
        .filter(F.col("in_transit_quantity").isNotNull())
        .select(*STOCK_KEY, "in_transit_quantity")
    )


def transfer_quantity(transfers: DataFrame) -> DataFrame:
    """Other status-2 transfer quantity per stock key, all types together."""
    return (
        transfer_quantities(transfers)
        .filter(F.col("transfer_quantity").isNotNull())
        .select(*STOCK_KEY, "transfer_quantity")
    )


def unit_cost_per_sku(products: DataFrame) -> DataFrame:
    """Unit cost per SKU text: the sum over distinct product rows (a null
    cost counts 0), rounded half away from zero to 3 decimals."""
    p = products.select("sku", "unit_cost").distinct()
    total = F.sum(F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(12,4)")))
    return p.groupBy("sku").agg(F.round(total, 3).cast(MONEY).alias("unit_cost"))


def vendor_unit_cost(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Unit cost per distinct stock key; 0 when the SKU is not in the
    product master. Costs are aggregated per SKU before the join, so stock on
    several dates or repeated product rows never multiply a cost."""
    keys = stock.select(*STOCK_KEY).distinct()
    cost = unit_cost_per_sku(products)
    j = keys.join(cost, keys["sku"].cast("string") == cost["sku"], "left")
    return j.select(
        keys["company"], keys["location"], keys["sku"], F.coalesce(cost["unit_cost"], F.lit(0).cast(MONEY)).alias("unit_cost")
    )


def available_units(reserve_exempt: Column) -> Column:
    """On hand less damaged and lost units, and less both reserves at
    locations that hold reserved stock apart (``reserve_exempt`` true)."""
    short = F.col("on_hand") - F.col("damaged") - F.col("lost")
    full = short - F.col("reserve_merchandise") - F.col("reserve_picking")
    return F.when(F.coalesce(reserve_exempt, F.lit(False)), full).otherwise(short)


def reserve_location(locations: DataFrame) -> DataFrame:
    """Per location: whether both reserves are subtracted (an inventory
    location in the US that neither sells nor holds damaged stock)."""
    cond = (
        (F.col("is_inventory") == "Y")
        & (F.col("country") == "US")
        & (F.col("is_sales") == "N")
        & (F.col("is_damage") == "N")
    )
    return locations.select("location", F.coalesce(cond, F.lit(False)).alias("__reserve"))


def opening_from(prior: DataFrame | None) -> DataFrame | None:
    """Closing cost, retail and units of a prior snapshot per location and
    SKU, named as opening values."""
    if prior is None:
        return None
    rec = F.min(F.struct("ending_cost", "ending_retail", "ending_units"))
    return prior.groupBy("location", "sku").agg(rec.alias("__p")).select(
        "location",
        "sku",
        F.col("__p.ending_cost").cast(MONEY).alias("opening_cost"),
        F.col("__p.ending_retail").cast(MONEY).alias("opening_retail"),
        F.col("__p.ending_units").cast("int").alias("opening_units"),
    )


def inventory_snapshot(inputs: InventoryInputs, business_date: dt.date | str, prior: DataFrame | None,
                       created_at: Column | None = None) -> DataFrame:
    """The snapshot rows of one business date.

    ``prior`` is the snapshot of the opening date (or None); its rows are
    matched by location and SKU."""
    stock = inputs.stock.filter(F.col("business_date") == _date(business_date)).distinct()
    loc = reserve_location(inputs.locations)
    moves = transfer_quantities(inputs.transfers)
    cost = unit_cost_per_sku(inputs.products)
    s = stock.join(loc, "location", "left").join(moves, STOCK_KEY, "left")
    s = s.join(cost.withColumnRenamed("sku", "__sku_text"), F.col("sku").cast("string") == F.col("__sku_text"), "left")
    opening = opening_from(prior)
    if opening is not None:
        s = s.join(opening, ["location", "sku"], "left")
    else:
        s = s.withColumns({
            "opening_cost": F.lit(None).cast(MONEY),
            "opening_retail": F.lit(None).cast(MONEY),
            "opening_units": F.lit(None).cast("int"),
        })
    unit_cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast(MONEY))
    zero_money = F.lit(0).cast(ON_ORDER_MONEY)
    return s.select(
        F.col("business_date"),
        F.col("location"),
        F.col("sku"),
        available_units(F.col("__reserve")).cast("int").alias("available_units"),
        F.col("damaged").cast("int").alias("damaged_units"),
        F.col("lost").cast("int").alias("lost_units"),
        F.col("on_hand").cast("int").alias("ending_units"),
        F.col("reserve_merchandise").cast("int"),
        F.col("reserve_picking").cast("int"),
        F.col("ending_cost").try_cast(MONEY).alias("ending_cost"),
        F.col("unit_retail").try_cast(MONEY).alias("unit_retail"),
        (F.col("on_hand") * F.col("unit_retail")).try_cast(MONEY).alias("ending_retail"),
        F.coalesce(F.col("in_transit_quantity"), F.lit(0)).cast("int").alias("in_transit_quantity"),
        F.coalesce(F.col("transfer_quantity"), F.lit(0)).cast("int").alias("transfer_quantity"),
        F.lit(0).alias("store_order_quantity"),
        unit_cost.alias("unit_cost"),
        (F.coalesce(F.col("on_hand"), F.lit(0)) * unit_cost).try_cast(MONEY).alias("net_vendor_cost"),
        F.lit(0).alias("on_order_units"),
        zero_money.alias("on_order_cost"),
        zero_money.alias("on_order_retail"),
        F.col("opening_cost"),
        F.col("opening_retail"),
        F.col("opening_units"),
        (created_at if created_at is not None else F.current_timestamp()).cast("timestamp").alias("created_at"),
    )


def open_order_quantity(details: DataFrame, controls: DataFrame) -> DataFrame:
    """Open store-order quantity per stock key: details whose control
    (matched on company, location and invoice) has status below 5."""
    open_ctl = controls.filter(F.col("status") < 5).select("company", "location", "invoice").distinct()
    d = details.join(open_ctl, ["company", "location", "invoice"], "left_semi")
    return d.groupBy(*STOCK_KEY).agg(F.sum(F.col("quantity").cast("bigint")).alias("open_order_quantity"))


def active_assortment(assortment: DataFrame, as_of: dt.date | str, successors: dict | None = None) -> DataFrame:
    """Distinct (location, sku) pairs of buyer class R, W or M processed on
    the day before ``as_of``, retired locations recoded to successors."""
    succ = LOCATION_SUCCESSORS if successors is None else successors
    a = assortment.filter(
        F.col("buyer_class").isin(*ACTIVE_BUYER_CLASSES) & (F.col("processing_date") == F.date_sub(_date(as_of), 1))
    )
    return a.select(remap_values("location", succ).cast("bigint").alias("location"), F.col("sku")).distinct()


def selling_locations(headers: DataFrame, lines: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Store texts with at least one sale line in the ``days`` days before
    ``as_of``, using each order's latest header version."""
    h = latest_per_key(
        headers.select("order_number", "store", "transaction_ts", "updated_ts"), ["order_number"], "updated_ts"
    )
    d = F.to_date("transaction_ts")
    h = h.filter(d.between(F.date_sub(_date(as_of), days), F.date_sub(_date(as_of), 1)))
    sales = lines.filter(F.col("transaction_type") == "S").select("order_number").distinct()
    return h.join(sales, "order_number", "left_semi").select("store").distinct()


def stock_flags(snapshot: DataFrame, active: DataFrame, selling: DataFrame) -> DataFrame:
    """Active, has-inventory and has-supply flags (0 or 1) of snapshot rows.

    A row is active when its (location, sku) is in the active assortment and
    its location sold anything in the week."""
    act = active.join(selling, F.col("location").cast("string") == F.col("store"), "left_semi").select(
        "location", "sku", F.lit(True).alias("__active")
    )
    s = snapshot.join(act, ["location", "sku"], "left")
    a = F.coalesce(F.col("__active"), F.lit(False))
    return s.select(
        "business_date",
        "location",
        "sku",
        "available_units",
        "in_transit_quantity",
        flag(a).alias("active_flag"),
        flag(a & (F.col("available_units") >= 2)).alias("inventory_flag"),
        flag(a & ((F.col("available_units") + F.col("in_transit_quantity")) >= 2)).alias("sales_flag"),
    )


def dc_pool(snapshot: DataFrame, locations: DataFrame) -> DataFrame:
    """Per (business date, sku, centre name) over online, non-damage
    centres with a name: the lowest location and summed availability and
    in-transit units."""
    centres = locations.filter(
        (F.col("is_online") == "Y") & (F.col("is_damage") == "N") & is_present("dc_name")
    ).select("location", "dc_name")
    s = snapshot.join(centres, "location", "inner")
    return s.groupBy("business_date", "sku", "dc_name").agg(
        F.min("location").alias("pool_location"),
        F.sum("available_units").cast("bigint").alias("available_sum"),
        F.sum("in_transit_quantity").cast("bigint").alias("in_transit_sum"),
    )


def stock_flags_pooled(flags: DataFrame, pool: DataFrame) -> DataFrame:
    """Flags with inventory and sales recomputed from the pool sums on each
    pool's lowest location (whatever the active flag says; a null sum gives
    a null flag); other rows keep theirs."""
    p = pool.select(
        "business_date", F.col("pool_location").alias("location"), "sku", "available_sum", "in_transit_sum",
        F.lit(True).alias("__pooled"),
    )
    j = flags.join(p, ["business_date", "location", "sku"], "left")
    pooled = F.coalesce(F.col("__pooled"), F.lit(False))
    inv = F.when(F.col("available_sum").isNull(), F.lit(None)).otherwise(flag(F.col("available_sum") >= 2))
    tot = F.col("available_sum") + F.col("in_transit_sum")
    sal = F.when(tot.isNull(), F.lit(None)).otherwise(flag(tot >= 2))
    return j.select(
        "business_date",
        "location",
        "sku",
        "active_flag",
        F.when(pooled, inv).otherwise(F.col("inventory_flag")).cast("int").alias("inventory_flag"),
        F.when(pooled, sal).otherwise(F.col("sales_flag")).cast("int").alias("sales_flag"),
    )


def restamp(df: DataFrame, col: str, value: dt.date | str) -> DataFrame:
    """Replace a date column by a fixed date."""
    return df.withColumn(col, _date(value))
