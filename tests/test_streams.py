"""Streaming jobs: SQL results, resuming from a checkpoint, late rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.jobs import reconcile, streams, trips
from orchard.plans import trips as trip_plan
from orchard.sources.tables import read_table
from orchard.streaming.files import latest_snapshot
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("ride_share_groups_stream", streams.RIDE_SHARE_GROUPS_STREAM_SQL),
    ("channel_log_stream", streams.CHANNEL_LOG_STREAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(streams, name)(spark, root), duck(root), sql)


def _split(df, n: int, staging: str) -> list[str]:
    """Write ``df`` as ``n`` Parquet files and return their paths."""
    df.repartition(n).write.mode("overwrite").parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _deliver(files: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def test_groups_resume_from_checkpoint(spark, sf_small):
    """Files arrive in two steps; the second run resumes from the first
    run's checkpoint and the table ends equal to the batch result."""
    work = tempfile.mkdtemp(prefix="orchard-stream-")
    t = read_table(spark, sf_small, "trips")
    zones = read_table(spark, sf_small, "zones")
    parts = _split(t, 4, f"{work}/staging")
    landing, base = f"{work}/landing", f"{work}/job"
    _deliver(parts[:2], landing)
    first = streams.ride_share_groups_stream_job(spark, landing, zones, base, max_files=1, compact_every=3)
    assert first.count() > 0
    _deliver(parts[2:], landing)
    final = streams.ride_share_groups_stream_job(spark, landing, zones, base, max_files=1, compact_every=3)
    batches = [d for d in os.listdir(f"{base}/table") if d.startswith("batch_id=")]
    assert len(batches) == 4
    # Batches 0-2 were compacted into one snapshot; the table reads it plus batch 3.
    assert latest_snapshot(spark, f"{base}/table") == 2
    assert rows_of(final) == rows_of(trip_plan.ride_share_groups(t, zones))
    again = streams.ride_share_groups_stream_job(spark, landing, zones, base, max_files=1, compact_every=3)
    assert rows_of(again) == rows_of(final)


def test_groups_count_very_late_trips(spark):
    """A trip years older than the rest still lands in its own group."""
    work = tempfile.mkdtemp(prefix="orchard-stream-")
    zones = spark.createDataFrame([(1, "B1", "Z1"), (2, "B2", "Z2")], "zone_id int, borough string, zone string")
    schema = "pickup_ts timestamp_ntz, passengers int, pickup_zone int, total_amount double"
    recent = spark.createDataFrame(
        [(dt.datetime(2026, 4, 2, 10, 2, 29), 1, 1, 10.0), (dt.datetime(2026, 4, 2, 10, 2, 31), 2, 1, 5.0),
         (dt.datetime(2026, 4, 2, 10, 2, 40), None, 1, 7.0), (dt.datetime(2026, 4, 2, 10, 0, 0), 1, 3, 1.0)], schema)
    late = spark.createDataFrame([(dt.datetime(2009, 1, 1, 0, 1, 0), 0, 2, 2.5)], schema)

    def widen(df):
        return df.select(
            F.lit(1).alias("vendor_id"), "pickup_ts", F.col("pickup_ts").alias("dropoff_ts"), "passengers",
            F.lit(1.0).alias("distance"), F.lit(1).alias("rate_code"), F.lit("N").alias("store_fwd"), "pickup_zone",
            F.lit(1).alias("dropoff_zone"), F.lit(1).alias("payment_type"), F.lit(1.0).alias("fare"),
            F.lit(0.0).alias("tip"), F.lit(0.0).alias("tolls"), "total_amount")

    landing, base = f"{work}/landing", f"{work}/job"
    widen(recent).coalesce(1).write.parquet(f"{work}/a")
    widen(late).coalesce(1).write.parquet(f"{work}/b")
    _deliver(_split(spark.read.parquet(f"{work}/a"), 1, f"{work}/a2"), landing)
    streams.ride_share_groups_stream_job(spark, landing, zones, base)
    _deliver(_split(spark.read.parquet(f"{work}/b"), 1, f"{work}/b2"), landing)
    got = sorted(tuple(r) for r in streams.ride_share_groups_stream_job(spark, landing, zones, base).collect())
    assert got == [
        (dt.datetime(2009, 1, 1, 0, 0), 2, "B2", "Z2", 1, 2.5),
        (dt.datetime(2026, 4, 2, 10, 0), 1, "B1", "Z1", 1, 10.0),
        (dt.datetime(2026, 4, 2, 10, 5), 1, "B1", "Z1", 1, 5.0),
    ]


def test_log_table_takes_late_redeliveries(spark, sf_small):
    """Re-deliveries days later and exact repeats replace rows, never add
    them; the table equals the batch log over everything delivered."""
    work = tempfile.mkdtemp(prefix="orchard-stream-")
    pay = read_table(spark, sf_small, "payments")
    log = read_table(spark, sf_small, "order_log")
    # Made-up re-deliveries: a sample of log rows sent again three days later.
    again_pay = pay.filter(F.col("log_order_id") % 7 == 0).withColumn(
        "loaded_ts", F.col("loaded_ts") + F.expr("INTERVAL 3 DAYS"))
    again_log = log.filter(F.col("log_order_id") % 5 == 0)
    pay_files = _split(pay, 2, f"{work}/p1") + _split(again_pay, 1, f"{work}/p2")
    log_files = _split(log, 2, f"{work}/l1") + _split(again_log, 1, f"{work}/l2")
    base = f"{work}/job"
    _deliver(pay_files[:2], f"{work}/pay")
    _deliver(log_files[:2], f"{work}/log")
    first = streams.channel_log_stream_job(spark, f"{work}/pay", f"{work}/log", base, max_files=1, compact_every=1)
    n = first.count()
    assert latest_snapshot(spark, f"{base}/table") is not None
    _deliver(pay_files[2:], f"{work}/pay")
    _deliver(log_files[2:], f"{work}/log")
    final = streams.channel_log_stream_job(spark, f"{work}/pay", f"{work}/log", base, max_files=1, compact_every=1)
    assert final.count() == n
    assert final.groupBy("channel", "log_order_id").count().filter("count > 1").count() == 0
    a = reconcile.plan.channel_a_log(pay.unionByName(again_pay))
    b = reconcile.plan.channel_b_log(log.unionByName(again_log))
    want = a.select(F.lit("alpha").alias("channel"), "log_order_id", F.lit(None).cast("string").alias("order_number"),
                    "approval_code", "store", "transaction_ts", "transaction_date", "log_user_id", "loaded_ts").unionByName(
        b.select(F.lit("beta").alias("channel"), "log_order_id", "order_number", "approval_code",
                 F.lit(None).cast("string").alias("store"), "transaction_ts",
                 F.lit(None).cast("date").alias("transaction_date"), "log_user_id", "loaded_ts"))
    assert rows_of(final) == rows_of(want.select(*final.columns))
    moved = final.join(again_pay.select("log_order_id", F.col("loaded_ts").alias("later")), "log_order_id")
    assert moved.filter(F.col("loaded_ts") != F.col("later")).count() == 0
