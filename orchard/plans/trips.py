"""Taxi trip analytics.

Inputs are ``trips`` (one row per trip, no trip id) and the ``zones``
dimension. Every count aggregates the trips first and joins zone names
afterwards, so the join sees one row per zone or group instead of one per
trip, and a zone holding a large share of pickups is reduced map-side
before any shuffle. Zone joins are inner: a trip whose zone is not listed
drops out of the named reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orchard.functions.dates import nearest_time_bucket
from orchard.operators.carry import carry_forward, running_total


@dataclass(frozen=True)
class RideShareParams:
    """Ride-sharing impact model.

    ``attempt`` is the share of trips offered sharing, ``accept`` the share
    of offers accepted, ``discount`` the price cut per accepted ride,
    ``extra_cost`` the cost of a rejected offer and ``share`` the fraction
    of the mean fare kept as cost reduction."""

    attempt: float = 0.05
    accept: float = 0.3
    discount: float = 5.0
    extra_cost: float = 2.0
    share: float = 0.6


# Share of trips that were shareable in the day of trips the impact model was
# first fitted on: 289,623 of 331,893.
SHAREABLE_WEIGHT = 289623 / 331893


def _zones(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", "borough", "zone")


def trip_zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per listed pickup zone, named with zone and borough."""
    counts = trips.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("total_trips"))
    z = _zones(zones)
    return counts.join(z, counts["pickup_zone"] == z["zone_id"], "inner").select(
        "pickup_zone", "borough", "zone", "total_trips"
    )


def trip_borough_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone pickup counts rolled up to boroughs (a null borough is a group)."""
    return trip_zone_pickups(trips, zones).groupBy("borough").agg(F.sum("total_trips").cast("bigint").alias("total_trips"))


def hour_of_day(ts: str = "pickup_ts") -> Column:
    """Wall-clock hour of a timestamp, 0-23."""
    return F.hour(F.col(ts)).cast("int")


def is_long(threshold: float) -> Column:
    """Trip distance at least ``threshold`` miles."""
    return F.col("distance") >= F.lit(threshold)


def trip_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per hour of day."""
    return trips.groupBy(hour_of_day().alias("hour_of_day")).agg(F.count(F.lit(1)).alias("total_trips"))


def trip_distance_summary(trips: DataFrame, threshold: int = 30) -> DataFrame:
    """One row: count, threshold, mean, sample deviation and extremes of
    distance, all in a single aggregation pass."""
    return trips.agg(
        F.count(F.lit(1)).alias("count"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.avg("distance").alias("mean"),
        F.stddev_samp("distance").alias("stddev"),
        F.min("distance").alias("min"),
        F.max("distance").alias("max"),
    )


def trip_length_split(trips: DataFrame, threshold: float = 30) -> DataFrame:
    """Trips counted by whether they are long."""
    return trips.groupBy(is_long(threshold).alias("is_long")).agg(F.count(F.lit(1)).alias("count"))


def trip_hour_length_counts(trips: DataFrame, threshold: float = 30) -> DataFrame:
    """Pickups per hour of day and long/short flag."""
    return trips.groupBy(hour_of_day().alias("hour_of_day"), is_long(threshold).alias("is_long")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )


def popular_routes(trips: DataFrame, zones: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Trips per (pickup, drop-off) zone pair, both ends listed, with the
    names of both zones. ``predicate`` restricts the trips counted."""
    t = trips if predicate is None else trips.filter(predicate)
    pairs = t.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("total_trips"))
    z = _zones(zones)
    pu = z.select(F.col("zone_id").alias("pu_id"), F.col("zone").alias("pickup_zone_name"))
    do = z.select(F.col("zone_id").alias("do_id"), F.col("zone").alias("dropoff_zone_name"))
    return (
        pairs.join(pu, pairs["pickup_zone"] == pu["pu_id"], "inner")
        .join(do, pairs["dropoff_zone"] == do["do_id"], "inner")
        .select("pickup_zone", "dropoff_zone", "pickup_zone_name", "dropoff_zone_name", "total_trips")
    )


def long_trip_predicate(long_only: bool | None, threshold: float = 30) -> Column | None:
    """None for all trips, else long or short trips only."""
    if long_only is None:
        return None
    return is_long(threshold) if long_only else ~is_long(threshold)


def trip_rate_code_counts(trips: DataFrame) -> DataFrame:
    """Trips per rate code; null is a code of its own."""
    return trips.groupBy("rate_code").agg(F.count(F.lit(1)).alias("total_trips"))


def rate_code_daily(trips: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup day and rate code."""
    return trips.groupBy(F.to_date("pickup_ts").alias("pickup_day"), "rate_code").agg(
        F.count(F.lit(1)).alias("total_trips")
    )


def shareable(below: int = 3) -> Column:
    """Trips with fewer than ``below`` passengers. Unknown passengers give
    null, which neither a filter nor ``count_if`` counts as true; kept as a
    plain comparison so the filter reaches the Parquet scan."""
    return F.col("passengers") < F.lit(below)


def shareable_trip_counts(trips: DataFrame, below: int = 3) -> DataFrame:
    """One row: shareable trips and all trips, in one pass."""
    return trips.agg(
        F.count_if(shareable(below)).cast("bigint").alias("shareable_trips"),
        F.count(F.lit(1)).alias("all_trips"),
    )


def ride_share_groups(trips: DataFrame, zones: DataFrame, below: int = 3, seconds: int = 300) -> DataFrame:
    """Shareable trips per nearest ``seconds`` mark and listed pickup zone,
    with trip count and fare sum."""
    groups = ride_share_partials(trips.filter(shareable(below)), seconds)
    return name_groups(groups, zones)


def ride_share_partials(trips: DataFrame, seconds: int = 300) -> DataFrame:
    """Per (mark, pickup zone): trip count and total_amount sum. Partial
    results of disjoint trip sets add up to the result over their union."""
    return trips.groupBy(
        nearest_time_bucket("pickup_ts", seconds).alias("approximate_datetime"), "pickup_zone"
    ).agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_amount"))


def name_groups(groups: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep groups of listed pickup zones and add borough and zone names."""
    z = _zones(zones)
    return groups.join(z, groups["pickup_zone"] == z["zone_id"], "inner").select(
        "approximate_datetime", "pickup_zone", "borough", "zone", "total_trips", "total_amount"
    )


def mean_fare(trips: DataFrame) -> DataFrame:
    """One row with the mean total_amount over all trips."""
    return trips.agg(F.avg("total_amount").alias("mean_fare"))


def impact_columns(trip_count: Column, mean: Column, p: RideShareParams) -> dict[str, Column]:
    """Grouped rides and the accepted, rejected and total impact of a group."""
    grouped = trip_count * F.lit(p.attempt)
    accepted = grouped * F.lit(p.accept) * (F.lit(p.share) * mean - F.lit(p.discount))
    rejected = grouped * F.lit(1 - p.accept) * F.lit(p.extra_cost)
    return {
        "grouped_rides": grouped,
        "accepted_impact": accepted,
        "rejected_impact": rejected,
        "total_impact": accepted + rejected,
    }


def mean_fare_value(trips: DataFrame) -> Column:
    """The mean total_amount over all trips as a scalar subquery: Spark runs
    the aggregate once and uses the value inside the plan, without a join or
    a round trip through the driver program."""
    return trips.agg(F.avg("total_amount")).scalar()


def ride_share_impact(trips: DataFrame, zones: DataFrame, params: RideShareParams = RideShareParams(),
                      below: int = 3, seconds: int = 300) -> DataFrame:
    """Economic impact of ride sharing per group of ride_share_groups. The
    mean fare is over all trips, not only the shareable ones."""
    g = ride_share_groups(trips, zones, below, seconds)
    cols = impact_columns(F.col("total_trips"), mean_fare_value(trips), params)
    return g.select("approximate_datetime", "pickup_zone", "total_trips", *[v.alias(k) for k, v in cols.items()])


def ride_share_total(trips: DataFrame, zones: DataFrame, params: RideShareParams = RideShareParams(),
                     below: int = 3, seconds: int = 300) -> DataFrame:
    """One row: the sum of total_impact over all groups."""
    return ride_share_impact(trips, zones, params, below, seconds).agg(F.sum("total_impact").alias("total"))


def ride_share_total_scaled(trips: DataFrame, zones: DataFrame, weight: float = SHAREABLE_WEIGHT,
                            params: RideShareParams = RideShareParams(), seconds: int = 300) -> DataFrame:
    """As :func:`ride_share_total` with every trip counted and each group's
    trip count multiplied by ``weight`` before the impact formula."""
    g = name_groups(ride_share_partials(trips, seconds), zones)
    cols = impact_columns(F.col("total_trips") * F.lit(weight), mean_fare_value(trips), params)
    return g.agg(F.sum(cols["total_impact"]).alias("total"))


def trip_fare_totals(trips: DataFrame, nulls: str = "drop") -> DataFrame:
    """One row: trips used, revenue (fare + tip + tolls) and the gap between
    total_amount and that sum over complete rows. ``nulls`` is ``'drop'``
    (only complete rows) or ``'zero'`` (nulls read as 0)."""
    money = ["fare", "tip", "tolls", "total_amount"]
    complete = F.col(money[0]).isNotNull()
    for c in money[1:]:
        complete = complete & F.col(c).isNotNull()
    parts = F.col("fare") + F.col("tip") + F.col("tolls")
    gap = F.sum(F.when(complete, F.col("total_amount") - parts))
    if nulls == "drop":
        return trips.filter(complete).agg(
            F.count(F.lit(1)).alias("trips"), F.sum(parts).alias("revenue"), gap.alias("gap")
        )
    if nulls == "zero":
        zparts = F.coalesce(F.col("fare"), F.lit(0.0)) + F.coalesce(F.col("tip"), F.lit(0.0)) + F.coalesce(
            F.col("tolls"), F.lit(0.0)
        )
        return trips.agg(F.count(F.lit(1)).alias("trips"), F.sum(zparts).alias("revenue"), gap.alias("gap"))
    raise ValueError("nulls must be 'drop' or 'zero'")


def first_pickup_per_zone(trips: DataFrame) -> DataFrame:
    """The earliest trip record of each pickup zone, ties broken by drop-off
    time, distance and total_amount (nulls first)."""
    rec = F.min(F.struct("pickup_ts", "dropoff_ts", "distance", "total_amount")).alias("r")
    return trips.groupBy("pickup_zone").agg(rec).select(
        "pickup_zone", "r.pickup_ts", "r.dropoff_ts", "r.distance", "r.total_amount"
    )


def trip_zone_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per listed zone and wall-clock day."""
    daily = trips.groupBy("pickup_zone", F.to_date("pickup_ts").alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    z = _zones(zones).select("zone_id")
    return daily.join(z, daily["pickup_zone"] == z["zone_id"], "left_semi")


def trip_payment_type_counts(trips: DataFrame) -> DataFrame:
    """Trips per payment type."""
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("total_trips"))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` (which must be a total order),
    numbered 1..k. Spark keeps only the best ``k`` rows per task and merges
    those, so no more than ``k`` rows per task ever move; the numbering runs
    over the ``k`` survivors alone."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed zones with the most pickups, ties to the smaller id."""
    z = trip_zone_pickups(trips, zones)
    return top_k(z, [F.col("total_trips").desc(), F.col("pickup_zone").asc()], k)


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 3, predicate: Column | None = None) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) pairs of listed zones among
    trips passing ``predicate``, ties to the smaller ids."""
    r = popular_routes(trips, zones, predicate)
    return top_k(r, [F.col("total_trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()], k)


def trip_zone_dropoffs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Drop-offs per listed drop-off zone, named with zone and borough."""
    counts = trips.groupBy("dropoff_zone").agg(F.count(F.lit(1)).alias("total_trips"))
    z = _zones(zones)
    return counts.join(z, counts["dropoff_zone"] == z["zone_id"], "inner").select(
        "dropoff_zone", "borough", "zone", "total_trips"
    )


def top_dropoff_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed zones with the most drop-offs, ties to the smaller id."""
    z = trip_zone_dropoffs(trips, zones)
    return top_k(z, [F.col("total_trips").desc(), F.col("dropoff_zone").asc()], k)


# What the meter doesn't always send.
METER_COLUMNS = ("passengers", "rate_code", "store_fwd")


def fill_meter_gaps(trips: DataFrame, cols: Sequence[str] = METER_COLUMNS) -> DataFrame:
    """Every trip, with nulls in ``cols`` replaced by what the fleet's meters
    last sent up to its pickup, and whether any was (``filled``)."""
    nulls = lambda: sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    filled = carry_forward(trips.withColumn("_nulls", nulls()), cols, "pickup_ts")
    return filled.select(*trips.columns, (nulls() < F.col("_nulls")).alias("filled"))


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """The number of trips under way at every moment at which one starts or
    ends. Trips that end at or before their start never are."""
    ends = F.array(F.struct(F.col("pickup_ts").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("dropoff_ts").alias("moment"), F.lit(-1).alias("change")))
    changes = trips.filter("dropoff_ts > pickup_ts").select(F.inline(ends))
    return running_total(changes, "change", "moment", "in_progress")
