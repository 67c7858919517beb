"""Ride-sharing groups maintained while trips arrive as files.

Every micro-batch keeps its shareable trips and reduces them to partial
results per (nearest five-minute mark, pickup zone): a trip count and a fare
sum. Partials of disjoint trip sets add up to the result over their union,
so the table is the sum of all batch partials, named with the static zones
table. A trip that arrives days or years late lands in its own group like
any other: there is no watermark, and nothing is dropped. The state kept
between batches is only the file source's log of files already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.plans.trips import name_groups, ride_share_partials, shareable
from orchard.streaming.files import DEFAULT_MAX_FILES, file_stream, read_batches, start_batches

TRIPS_SCHEMA = (
    "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passengers int, distance double, "
    "rate_code int, store_fwd string, pickup_zone int, dropoff_zone int, payment_type int, fare double, "
    "tip double, tolls double, total_amount double"
)

PARTIALS_SCHEMA = "approximate_datetime timestamp_ntz, pickup_zone int, total_trips bigint, total_amount double"


# Batches between snapshots of the group table.
COMPACT_EVERY = 50


def sum_partials(partials: DataFrame) -> DataFrame:
    """Partials of the same group added up (partials of disjoint trip sets
    add up to the partials of their union)."""
    return partials.groupBy("approximate_datetime", "pickup_zone").agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"), F.sum("total_amount").alias("total_amount")
    )


def start_ride_share_groups(spark: SparkSession, trips_path: str, table_path: str, checkpoint: str,
                            below: int = 3, seconds: int = 300, max_files: int | None = DEFAULT_MAX_FILES,
                            available_now: bool = True, interval: str | None = None,
                            compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the query that writes partial
    groups of the trips arriving under ``trips_path`` to ``table_path``."""
    trips = file_stream(spark, trips_path, TRIPS_SCHEMA, max_files).filter(shareable(below))
    return start_batches(
        trips, lambda batch: ride_share_partials(batch, seconds), table_path, checkpoint,
        available_now=available_now, interval=interval,
        combine=sum_partials, schema=PARTIALS_SCHEMA, compact_every=compact_every,
    )


def ride_share_groups_table(spark: SparkSession, table_path: str, zones: DataFrame) -> DataFrame:
    """The groups as they stand: partials summed per group, kept for listed
    zones and named with borough and zone."""
    return name_groups(sum_partials(read_batches(spark, table_path, PARTIALS_SCHEMA)), zones)
