"""Trip analytics against their SQL statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orchard.jobs import trips as jobs
from orchard.plans import trips as plan
from tests.oracle import assert_same, duck

CASES = [
    ("trip_zone_pickups", jobs.TRIP_ZONE_PICKUPS_SQL),
    ("trip_borough_pickups", jobs.TRIP_BOROUGH_PICKUPS_SQL),
    ("trip_hourly_pickups", jobs.TRIP_HOURLY_PICKUPS_SQL),
    ("trip_distance_summary", jobs.TRIP_DISTANCE_SUMMARY_SQL),
    ("trip_length_split", jobs.TRIP_LENGTH_SPLIT_SQL),
    ("trip_hour_length_counts", jobs.TRIP_HOUR_LENGTH_COUNTS_SQL),
    ("popular_routes", jobs.POPULAR_ROUTES_SQL),
    ("trip_rate_code_counts", jobs.TRIP_RATE_CODE_COUNTS_SQL),
    ("rate_code_daily", jobs.RATE_CODE_DAILY_SQL),
    ("shareable_trip_counts", jobs.SHAREABLE_TRIP_COUNTS_SQL),
    ("ride_share_groups", jobs.RIDE_SHARE_GROUPS_SQL),
    ("ride_share_impact", jobs.RIDE_SHARE_IMPACT_SQL),
    ("ride_share_total", jobs.RIDE_SHARE_TOTAL_SQL),
    ("trip_fare_totals", jobs.TRIP_FARE_TOTALS_SQL),
    ("first_pickup_per_zone", jobs.FIRST_PICKUP_PER_ZONE_SQL),
    ("trip_zone_daily_filled", jobs.TRIP_ZONE_DAILY_FILLED_SQL),
    ("trip_payment_type_counts", jobs.TRIP_PAYMENT_TYPE_COUNTS_SQL),
    ("top_pickup_zones", jobs.TOP_PICKUP_ZONES_SQL),
    ("top_routes", jobs.TOP_ROUTES_SQL),
    ("top_dropoff_zones", jobs.TOP_DROPOFF_ZONES_SQL),
    ("ride_share_groups_sql", jobs.RIDE_SHARE_GROUPS_SQL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)


def _trips(spark, rows):
    schema = (
        "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passengers int, distance double, "
        "rate_code int, store_fwd string, pickup_zone int, dropoff_zone int, payment_type int, fare double, "
        "tip double, tolls double, total_amount double"
    )
    return spark.createDataFrame(rows, schema)


def _trip(ts, zone=1, passengers=1, total=20.0, distance=1.0):
    return (1, ts, ts, passengers, distance, 1, "N", zone, zone, 1, total, 0.0, 0.0, total)


def test_nearest_mark_rounds_halves_up(spark):
    base = dt.datetime(2026, 4, 1, 0, 0, 0)
    t = _trips(spark, [_trip(base + dt.timedelta(seconds=149)), _trip(base + dt.timedelta(seconds=150))])
    zones = spark.createDataFrame([(1, "B", "Z", "S")], "zone_id int, borough string, zone string, service_zone string")
    got = sorted(r["approximate_datetime"] for r in plan.ride_share_groups(t, zones).collect())
    assert got == [base, base + dt.timedelta(minutes=5)]


def test_total_impact_closed_form(spark):
    base = dt.datetime(2026, 4, 1, 8, 0, 0)
    rows = [_trip(base + dt.timedelta(minutes=7 * i)) for i in range(100)]
    rows.append(_trip(base, zone=999, passengers=5))
    t = _trips(spark, rows)
    zones = spark.createDataFrame([(1, "B", "Z", "S")], "zone_id int, borough string, zone string, service_zone string")
    total = plan.ride_share_total(t, zones).first()["total"]
    assert total == pytest.approx(10.5 + 7.0)
    wide = plan.ride_share_total(t, zones, seconds=3600).first()["total"]
    assert wide == pytest.approx(total)


def test_shareable_counts_null_and_zero(spark):
    ts = dt.datetime(2026, 4, 2, 9, 0, 0)
    t = _trips(spark, [_trip(ts, passengers=None), _trip(ts, passengers=0), _trip(ts, passengers=3)])
    row = plan.shareable_trip_counts(t).first()
    assert (row["shareable_trips"], row["all_trips"]) == (1, 3)


def test_first_pickup_ties_nulls_first(spark):
    ts = dt.datetime(2026, 4, 3, 9, 0, 0)
    rows = [_trip(ts, total=5.0), _trip(ts, total=None), _trip(ts + dt.timedelta(hours=1), total=1.0)]
    row = plan.first_pickup_per_zone(_trips(spark, rows)).first()
    assert row["total_amount"] is None


def test_popular_routes_predicate(spark, sf_mid):
    long_rows = jobs.popular_routes(spark, sf_mid, long_only=True).agg(F.sum("total_trips")).first()[0]
    short_rows = jobs.popular_routes(spark, sf_mid, long_only=False).agg(F.sum("total_trips")).first()[0]
    all_rows = jobs.popular_routes(spark, sf_mid).agg(F.sum("total_trips")).first()[0]
    assert long_rows + short_rows == all_rows


def test_sample_is_repeatable_and_bounded(spark, sf_mid):
    a = jobs.sample_trips(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/trips.parquet").count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, jobs.sample_trips(spark, sf_mid).collect()))


def test_top_k_breaks_ties_by_key(spark):
    zones = spark.createDataFrame([(i, "B", f"Z{i}") for i in range(1, 6)], "zone_id int, borough string, zone string")
    # Zones 2, 3 and 4 tie on two pickups; zone 9 is not listed.
    picks = [1, 2, 2, 3, 3, 4, 4, 5, 9, 9, 9, 9]
    trips = spark.createDataFrame([(z,) for z in picks], "pickup_zone int")
    got = [tuple(r) for r in plan.top_pickup_zones(trips, zones, 3).collect()]
    assert sorted(got) == [(1, 2, "B", "Z2", 2), (2, 3, "B", "Z3", 2), (3, 4, "B", "Z4", 2)]
    assert plan.top_pickup_zones(trips, zones, 0).count() == 0
    assert plan.top_pickup_zones(trips, zones, 50).count() == 5


def test_sql_functions_equal_column_helpers(spark):
    from orchard.functions.dates import nearest_time_bucket
    from orchard.functions.sql_functions import register_sql_functions

    register_sql_functions(spark)
    rows = [(dt.datetime(2026, 4, 1, 0, 2, 29), 2), (dt.datetime(2026, 4, 1, 0, 2, 30), None),
            (dt.datetime(1969, 12, 31, 23, 57, 30), 3), (dt.datetime(2009, 1, 1, 23, 59, 59, 999999), 0)]
    df = spark.createDataFrame(rows, "pickup_ts timestamp_ntz, passengers int")
    got = df.select(
        F.expr("orchard_nearest_mark(pickup_ts, 300)").alias("a"), nearest_time_bucket("pickup_ts", 300).alias("b"),
        F.expr("orchard_is_shareable(passengers, 3)").alias("c"), plan.shareable(3).alias("d"),
    ).collect()
    assert all(r.a == r.b and r.c == r.d for r in got)
    assert [r.a for r in got] == [dt.datetime(2026, 4, 1, 0, 0), dt.datetime(2026, 4, 1, 0, 5),
                                  dt.datetime(1969, 12, 31, 23, 55), dt.datetime(2009, 1, 2, 0, 0)]
