"""Trip analytics jobs over a folder holding ``trips`` and ``zones``.

Each job takes ``(spark, root)``, reads the tables it needs from ``root`` and
returns the result DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over tables named ``trips`` and ``zones``; the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.sql_functions import register_sql_functions
from orchard.functions.synthetic import keep_by_hash
from orchard.operators.windows import fill_date_gaps
from orchard.plans import trips as plan
from orchard.sources.catalog import sql_over_views
from orchard.sources.files import read_csv, write_single_file
from orchard.sources.tables import read_table


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zones")


def trip_zone_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per listed pickup zone with borough and zone names."""
    return plan.trip_zone_pickups(_trips(spark, root), _zones(spark, root))


TRIP_ZONE_PICKUPS_SQL = """
SELECT t.pickup_zone, z.borough, z.zone, t.total_trips
FROM (SELECT pickup_zone, count(*) AS total_trips FROM trips GROUP BY pickup_zone) t
JOIN zones z ON t.pickup_zone = z.zone_id
"""


def trip_borough_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickups of listed zones per borough."""
    return plan.trip_borough_pickups(_trips(spark, root), _zones(spark, root))


TRIP_BOROUGH_PICKUPS_SQL = """
SELECT z.borough, count(*)::BIGINT AS total_trips
FROM trips t JOIN zones z ON t.pickup_zone = z.zone_id
GROUP BY z.borough
"""


def trip_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per hour of day."""
    return plan.trip_hourly_pickups(_trips(spark, root))


TRIP_HOURLY_PICKUPS_SQL = """
SELECT hour(pickup_ts)::INTEGER AS hour_of_day, count(*) AS total_trips FROM trips GROUP BY 1
"""


def trip_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, threshold, mean, sample deviation and extremes of distance."""
    return plan.trip_distance_summary(_trips(spark, root), 30)


TRIP_DISTANCE_SUMMARY_SQL = """
SELECT count(*) AS count, 30::INTEGER AS threshold, avg(distance) AS mean, stddev_samp(distance) AS stddev,
       min(distance) AS min, max(distance) AS max
FROM trips
"""


def trip_length_split(spark: SparkSession, root: str) -> DataFrame:
    """Trips counted by long (distance >= 30) or not."""
    return plan.trip_length_split(_trips(spark, root), 30)


TRIP_LENGTH_SPLIT_SQL = """
SELECT distance >= 30 AS is_long, count(*) AS count FROM trips GROUP BY 1
"""


def trip_hour_length_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per hour of day and long/short flag."""
    return plan.trip_hour_length_counts(_trips(spark, root), 30)


TRIP_HOUR_LENGTH_COUNTS_SQL = """
SELECT hour(pickup_ts)::INTEGER AS hour_of_day, distance >= 30 AS is_long, count(*) AS total_trips
FROM trips GROUP BY 1, 2
"""


def popular_routes(spark: SparkSession, root: str, long_only: bool | None = None) -> DataFrame:
    """Trips per pickup and drop-off zone pair with both zone names."""
    return plan.popular_routes(_trips(spark, root), _zones(spark, root), plan.long_trip_predicate(long_only))


POPULAR_ROUTES_SQL = """
SELECT t.pickup_zone, t.dropoff_zone, pz.zone AS pickup_zone_name, dz.zone AS dropoff_zone_name,
       count(*) AS total_trips
FROM trips t JOIN zones pz ON t.pickup_zone = pz.zone_id JOIN zones dz ON t.dropoff_zone = dz.zone_id
GROUP BY 1, 2, 3, 4
"""


def trip_rate_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per rate code."""
    return plan.trip_rate_code_counts(_trips(spark, root))


TRIP_RATE_CODE_COUNTS_SQL = """
SELECT rate_code, count(*) AS total_trips FROM trips GROUP BY 1
"""


def rate_code_daily(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup day and rate code."""
    return plan.rate_code_daily(_trips(spark, root))


RATE_CODE_DAILY_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_day, rate_code, count(*) AS total_trips FROM trips GROUP BY 1, 2
"""


def shareable_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shareable (fewer than three passengers) and all trips."""
    return plan.shareable_trip_counts(_trips(spark, root), 3)


SHAREABLE_TRIP_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE passengers < 3) AS shareable_trips, count(*) AS all_trips FROM trips
"""


def ride_share_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shareable trips per nearest five-minute mark and listed pickup zone."""
    return plan.ride_share_groups(_trips(spark, root), _zones(spark, root))


# The mark is computed on whole epoch seconds, rounded half away from zero.
RIDE_SHARE_GROUPS_SQL = """
WITH g AS (
  SELECT TIMESTAMP '1970-01-01 00:00:00'
           + to_seconds(CAST(round(floor(epoch(pickup_ts)) / 300) AS BIGINT) * 300) AS approximate_datetime,
         pickup_zone, count(*) AS total_trips, sum(total_amount) AS total_amount
  FROM trips WHERE passengers < 3 GROUP BY 1, 2
)
SELECT g.approximate_datetime, g.pickup_zone, z.borough, z.zone, g.total_trips, g.total_amount
FROM g JOIN zones z ON g.pickup_zone = z.zone_id
"""


def ride_share_impact(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, rejected and total impact of ride sharing per group."""
    return plan.ride_share_impact(_trips(spark, root), _zones(spark, root))


RIDE_SHARE_IMPACT_SQL = """
WITH g AS (
  SELECT TIMESTAMP '1970-01-01 00:00:00'
           + to_seconds(CAST(round(floor(epoch(pickup_ts)) / 300) AS BIGINT) * 300) AS approximate_datetime,
         pickup_zone, count(*) AS total_trips
  FROM trips WHERE passengers < 3 GROUP BY 1, 2
), m AS (SELECT avg(total_amount) AS mean_fare FROM trips)
SELECT g.approximate_datetime, g.pickup_zone, g.total_trips,
       g.total_trips * 0.05 AS grouped_rides,
       g.total_trips * 0.05 * 0.3 * (0.6 * m.mean_fare - 5) AS accepted_impact,
       g.total_trips * 0.05 * 0.7 * 2 AS rejected_impact,
       g.total_trips * 0.05 * 0.3 * (0.6 * m.mean_fare - 5) + g.total_trips * 0.05 * 0.7 * 2 AS total_impact
FROM g JOIN zones z ON g.pickup_zone = z.zone_id CROSS JOIN m
"""


def ride_share_total(spark: SparkSession, root: str) -> DataFrame:
    """Total impact of ride sharing over all groups."""
    return plan.ride_share_total(_trips(spark, root), _zones(spark, root))


RIDE_SHARE_TOTAL_SQL = """
WITH s AS (SELECT count(*) AS n FROM trips t JOIN zones z ON t.pickup_zone = z.zone_id WHERE t.passengers < 3),
     m AS (SELECT avg(total_amount) AS mean_fare FROM trips)
SELECT CASE WHEN s.n = 0 THEN NULL ELSE s.n * 0.05 * (0.3 * (0.6 * m.mean_fare - 5) + 0.7 * 2) END AS total
FROM s, m
"""


def trip_fare_totals(spark: SparkSession, root: str, nulls: str = "drop") -> DataFrame:
    """Trips used, revenue and fare gap, dropping incomplete rows."""
    return plan.trip_fare_totals(_trips(spark, root), nulls)


TRIP_FARE_TOTALS_SQL = """
SELECT count(*) AS trips, sum(fare + tip + tolls) AS revenue, sum(total_amount - (fare + tip + tolls)) AS gap
FROM trips
WHERE fare IS NOT NULL AND tip IS NOT NULL AND tolls IS NOT NULL AND total_amount IS NOT NULL
"""


def first_pickup_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """The earliest trip record of each pickup zone."""
    return plan.first_pickup_per_zone(_trips(spark, root))


FIRST_PICKUP_PER_ZONE_SQL = """
SELECT pickup_zone, pickup_ts, dropoff_ts, distance, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY pickup_ts NULLS FIRST, dropoff_ts NULLS FIRST,
                               distance NULLS FIRST, total_amount NULLS FIRST) AS rn
  FROM trips) WHERE rn = 1
"""


def trip_zone_daily_filled(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups per listed zone over each zone's whole span of days,
    missing days carrying the last count forward."""
    daily = plan.trip_zone_daily(_trips(spark, root), _zones(spark, root))
    return fill_date_gaps(daily, "pickup_day", ["trips"], ["pickup_zone"]).select(
        "pickup_zone", "pickup_day", "trips", "filled"
    )


TRIP_ZONE_DAILY_FILLED_SQL = """
WITH d AS (
  SELECT pickup_zone, CAST(pickup_ts AS DATE) AS pickup_day, count(*) AS trips
  FROM trips WHERE pickup_zone IN (SELECT zone_id FROM zones) GROUP BY 1, 2
), s AS (
  SELECT pickup_zone, CAST(unnest(generate_series(min(pickup_day), max(pickup_day), INTERVAL 1 DAY)) AS DATE) AS pickup_day
  FROM d GROUP BY 1
)
SELECT s.pickup_zone, s.pickup_day,
       last_value(d.trips IGNORE NULLS) OVER (PARTITION BY s.pickup_zone ORDER BY s.pickup_day
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trips,
       d.trips IS NULL AS filled
FROM s LEFT JOIN d ON s.pickup_zone = d.pickup_zone AND s.pickup_day = d.pickup_day
"""


def sample_trips(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of trips: each row is kept with probability
    ``fraction``, by a hash of the seed and the row's place in its file. The
    same seed and files keep the same rows, however the files are split."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return (
        _trips(spark, root)
        .filter(keep_by_hash(place, fraction, seed))
        .select("vendor_id", "pickup_ts", "pickup_zone", "distance", "total_amount")
    )



# Zones as a delimited file with a header line.
ZONES_CSV_SCHEMA = "zone_id int, borough string, zone string, service_zone string"


def ride_share_scaled_export(spark: SparkSession, trips_path: str, zones_path: str, out_path: str,
                             weight: float = plan.SHAREABLE_WEIGHT) -> DataFrame:
    """The economic-impact job end to end: trips (Parquet) and zones (CSV
    with a header) in, the scaled total impact written to ``out_path`` as
    CSV with a header, replacing what was there. Every trip counts and each
    group's trip count is weighted by the shareable share. Returns the file
    read back: one row, one column ``total``."""
    trips = spark.read.parquet(trips_path)
    zones = read_csv(spark, zones_path, schema=ZONES_CSV_SCHEMA, header=True)
    total = plan.ride_share_total_scaled(trips, zones, weight)
    write_single_file(total, out_path, fmt="csv", header=True)
    return read_csv(spark, out_path, schema="total double", header=True)


def trip_payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per payment type (1 card, 2 cash, others as coded)."""
    return plan.trip_payment_type_counts(_trips(spark, root))


TRIP_PAYMENT_TYPE_COUNTS_SQL = """
SELECT payment_type, count(*) AS total_trips FROM trips GROUP BY 1
"""


def top_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten listed zones with the most pickups, ranked."""
    return plan.top_pickup_zones(_trips(spark, root), _zones(spark, root), k)


TOP_PICKUP_ZONES_SQL = """
SELECT row_number() OVER (ORDER BY total_trips DESC, pickup_zone) AS rank, pickup_zone, borough, zone, total_trips
FROM (""" + TRIP_ZONE_PICKUPS_SQL + """)
QUALIFY rank <= 10
"""


def top_routes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three most frequent routes among long trips (30 miles or more)."""
    return plan.top_routes(_trips(spark, root), _zones(spark, root), k, plan.long_trip_predicate(True))


TOP_ROUTES_SQL = """
WITH r AS (
  SELECT t.pickup_zone, t.dropoff_zone, pz.zone AS pickup_zone_name, dz.zone AS dropoff_zone_name,
         count(*) AS total_trips
  FROM trips t JOIN zones pz ON t.pickup_zone = pz.zone_id JOIN zones dz ON t.dropoff_zone = dz.zone_id
  WHERE t.distance >= 30
  GROUP BY 1, 2, 3, 4
)
SELECT row_number() OVER (ORDER BY total_trips DESC, pickup_zone, dropoff_zone) AS rank, *
FROM r QUALIFY rank <= 3
"""


RIDE_SHARE_GROUPS_QUERY = """
SELECT g.approximate_datetime, g.pickup_zone, z.borough, z.zone, g.total_trips, g.total_amount
FROM (
  SELECT orchard_nearest_mark(pickup_ts, :seconds) AS approximate_datetime, pickup_zone,
         count(*) AS total_trips, sum(total_amount) AS total_amount
  FROM {trips}
  WHERE orchard_is_shareable(passengers, :below)
  GROUP BY 1, 2
) g
JOIN {zones} z ON g.pickup_zone = z.zone_id
"""


def ride_share_groups_sql(spark: SparkSession, root: str, below: int = 3, seconds: int = 300) -> DataFrame:
    """Ride-sharing groups stated as SQL text that calls the registered SQL
    functions; the same rows as :func:`ride_share_groups`."""
    register_sql_functions(spark)
    return sql_over_views(
        spark, RIDE_SHARE_GROUPS_QUERY, {"seconds": seconds, "below": below},
        trips=_trips(spark, root), zones=_zones(spark, root),
    )


RIDE_SHARE_GROUPS_SQL_SQL = RIDE_SHARE_GROUPS_SQL


def top_dropoff_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten listed zones with the most drop-offs, ranked."""
    return plan.top_dropoff_zones(_trips(spark, root), _zones(spark, root), k)


TOP_DROPOFF_ZONES_SQL = """
SELECT row_number() OVER (ORDER BY total_trips DESC, dropoff_zone) AS rank, dropoff_zone, borough, zone, total_trips
FROM (SELECT t.dropoff_zone, z.borough, z.zone, t.total_trips
      FROM (SELECT dropoff_zone, count(*) AS total_trips FROM trips GROUP BY dropoff_zone) t
      JOIN zones z ON t.dropoff_zone = z.zone_id)
QUALIFY rank <= 10
"""


def trip_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """All trips, with what their meter didn't send taken from the fleet's last
    known value."""
    return plan.fill_meter_gaps(_trips(spark, root))


TRIP_GAP_FILL_SQL = """
WITH p AS (SELECT pickup_ts, min(passengers) AS v FROM trips WHERE passengers IS NOT NULL GROUP BY pickup_ts),
r AS (SELECT pickup_ts, min(rate_code) AS v FROM trips WHERE rate_code IS NOT NULL GROUP BY pickup_ts),
s AS (SELECT pickup_ts, min(store_fwd) AS v FROM trips WHERE store_fwd IS NOT NULL GROUP BY pickup_ts)
SELECT t.* REPLACE (coalesce(t.passengers, p.v) AS passengers, coalesce(t.rate_code, r.v) AS rate_code, coalesce(t.store_fwd, s.v) AS store_fwd),
       (t.passengers IS NULL AND p.v IS NOT NULL) OR (t.rate_code IS NULL AND r.v IS NOT NULL) OR (t.store_fwd IS NULL AND s.v IS NOT NULL) AS filled
FROM trips t ASOF LEFT JOIN p ON t.pickup_ts >= p.pickup_ts ASOF LEFT JOIN r ON t.pickup_ts >= r.pickup_ts ASOF LEFT JOIN s ON t.pickup_ts >= s.pickup_ts
"""


def trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Trips under way at every moment at which one starts or ends."""
    return plan.trips_in_progress(_trips(spark, root))


TRIPS_IN_PROGRESS_SQL = """
WITH changes AS (
  SELECT pickup_ts AS moment, 1 AS change FROM trips WHERE dropoff_ts > pickup_ts
  UNION ALL SELECT dropoff_ts, -1 FROM trips WHERE dropoff_ts > pickup_ts
)
SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS in_progress FROM changes GROUP BY moment
"""
