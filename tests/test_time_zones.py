"""Results must not depend on the session time zone: the feeds hold
wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

import datetime as dt

import pytest

from orchard.functions.dates import nearest_time_bucket, ntz_literal
from orchard.operators.incremental import rows_after_mark

ZONES = ["America/Los_Angeles", "Asia/Kolkata", "UTC"]


@pytest.fixture()
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def use(zone: str) -> None:
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield use
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ZONES)
def test_rows_after_a_datetime_mark(spark, in_zone, zone):
    in_zone(zone)
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 5, 15, 0, 0, 0),), (dt.datetime(2026, 5, 15, 0, 0, 1),), (dt.datetime(2026, 5, 14, 23),)],
        "loaded_ts timestamp_ntz",
    )
    got = [r.loaded_ts for r in rows_after_mark(rows, "loaded_ts", dt.datetime(2026, 5, 15)).collect()]
    assert got == [dt.datetime(2026, 5, 15, 0, 0, 1)]


@pytest.mark.parametrize("zone", ZONES)
def test_literal_and_bucket_are_wall_clock(spark, in_zone, zone):
    in_zone(zone)
    # 2026-03-08 02:30 does not exist in Los Angeles (clocks spring forward).
    df = spark.range(1).select(
        ntz_literal(dt.datetime(2026, 3, 8, 2, 30, 0, 250000)).alias("t"),
        nearest_time_bucket(ntz_literal("2026-03-08 02:32:31")).alias("b"),
    )
    row = df.first()
    assert row.t == dt.datetime(2026, 3, 8, 2, 30, 0, 250000)
    assert row.b == dt.datetime(2026, 3, 8, 2, 35)
