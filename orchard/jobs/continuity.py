"""Stock continuity: how reliably each stock position was in stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans.inventory import STOCK_KEY, available_units, reserve_location
from orchard.sources.tables import read_table

# Units that a position needs to count as in stock.
IN_STOCK_UNITS = 2


def _walk(states: Column) -> Column:
    """Go through the daily states (true, false or null) in order, a null day
    keeping the state of the day before, and count what they amount to."""
    zero = F.lit(0)
    start = F.struct(F.lit(None).cast("boolean").alias("state"), zero.alias("known"), zero.alias("stocked"), zero.alias("out"), zero.alias("longest"))

    def step(seen: Column, today: Column) -> Column:
        state = F.coalesce(today, seen["state"])
        out = F.when(~state, seen["out"] + 1).otherwise(0)
        return F.struct(
            state.alias("state"), (seen["known"] + state.isNotNull().cast("int")).alias("known"),
            (seen["stocked"] + F.coalesce(state.cast("int"), zero)).alias("stocked"), out.alias("out"), F.greatest(seen["longest"], out).alias("longest"),
        )

    return F.aggregate(states, start, step)


def position_continuity(stock: DataFrame, locations: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """One row per stock position with a row in the ``days`` before ``as_of``:
    days with a known state, days in stock, the longest run of days out of
    stock, and whether it was in stock on the last day (null if unknown).

    A day without a row or without available units keeps the state of the day
    before. Repeated rows count once. A position's days are folded into one
    column each before the shuffle, so no window over its rows is needed."""
    week = [as_of - dt.timedelta(days=n) for n in range(days, 0, -1)]
    rows = stock.filter(F.col("business_date").between(week[0], week[-1])).join(reserve_location(locations), "location", "left")
    units = rows.select(*STOCK_KEY, "business_date", available_units(F.col("__reserve")).alias("units"))
    daily = units.groupBy(*STOCK_KEY).agg(*[F.max(F.when(F.col("business_date") == day, F.col("units"))).alias(f"day_{n}") for n, day in enumerate(week)])
    states = F.array(*[F.col(f"day_{n}") >= IN_STOCK_UNITS for n in range(days)])
    return daily.select(*STOCK_KEY, _walk(states).alias("w")).select(
        *STOCK_KEY, F.col("w.known").alias("known_days"), F.col("w.stocked").alias("in_stock_days"),
        F.col("w.longest").alias("longest_outage"), F.col("w.state").alias("in_stock_now"),
    )


def stock_continuity(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 5, 29)) -> DataFrame:
    """Continuity of every stock position over the week before ``as_of``."""
    return position_continuity(read_table(spark, root, "stock"), read_table(spark, root, "locations"), as_of)


STOCK_CONTINUITY_SQL = """
WITH rows AS (
  SELECT DISTINCT s.company, s.location, s.sku, s.business_date,
         s.on_hand - s.damaged - s.lost
           - CASE WHEN l.is_inventory = 'Y' AND l.country = 'US' AND l.is_sales = 'N' AND l.is_damage = 'N'
                  THEN s.reserve_merchandise + s.reserve_picking ELSE 0 END AS units
  FROM stock s LEFT JOIN locations l ON l.location = s.location
  WHERE s.business_date BETWEEN DATE '2026-05-22' AND DATE '2026-05-28'
), days AS (
  SELECT p.company, p.location, p.sku, d.day::DATE AS day, r.units >= 2 AS seen
  FROM (SELECT DISTINCT company, location, sku FROM rows) p
  CROSS JOIN generate_series(TIMESTAMP '2026-05-22', TIMESTAMP '2026-05-28', INTERVAL 1 DAY) d(day)
  LEFT JOIN rows r ON r.company = p.company AND r.location = p.location AND r.sku = p.sku AND r.business_date = d.day::DATE
), states AS (
  SELECT company, location, sku, day, last_value(seen IGNORE NULLS) OVER (PARTITION BY company, location, sku ORDER BY day) AS state FROM days
), runs AS (
  SELECT *, count(*) FILTER (WHERE state) OVER (PARTITION BY company, location, sku ORDER BY day) AS run FROM states
), outages AS (
  SELECT company, location, sku, run, count(*) FILTER (WHERE NOT state) AS out FROM runs GROUP BY ALL
)
SELECT company, location, sku, count(state)::INTEGER AS known_days, (count(*) FILTER (WHERE state))::INTEGER AS in_stock_days,
       (SELECT max(out) FROM outages o WHERE o.company = s.company AND o.location = s.location AND o.sku = s.sku)::INTEGER AS longest_outage,
       bool_or(state) FILTER (WHERE day = DATE '2026-05-28') AS in_stock_now
FROM states s GROUP BY company, location, sku
"""
