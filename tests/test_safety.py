"""Jobs must not lose or mix up data: in-place refreshes, path guards, ids,
file layouts and round trips on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orchard.jobs import freshness, inventory, orders, reconcile, trips
from orchard.operators.quality import GateFailed
from orchard.plans.reconcile import _clock_text
from orchard.plans.repair import packed_line_id
from orchard.sources import files
from tests.oracle import assert_same, duck

AS_OF = dt.date(2026, 5, 29)
PLAN = "location bigint, sku int, buyer_class string, processing_date date"


def test_assortment_refreshes_in_place(spark, scratch_dir):
    path = f"{scratch_dir}/assortment"
    spark.createDataFrame([(i % 7, i, "R", dt.date(2026, 5, 1)) for i in range(150)], PLAN).write.parquet(path)
    first = inventory.assortment_refresh_job(spark, spark.read.parquet(path), AS_OF, path).collect()
    second = inventory.assortment_refresh_job(spark, spark.read.parquet(path), AS_OF, path).collect()
    assert len(first) == 150 and Counter(first) == Counter(second)


def test_failed_gate_leaves_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/assortment"
    spark.createDataFrame([(1, 2, "R", dt.date(2026, 5, 1))], PLAN).write.parquet(path)
    with pytest.raises(GateFailed):
        inventory.assortment_refresh_job(spark, spark.read.parquet(path), AS_OF, path)
    assert [r.processing_date for r in spark.read.parquet(path).collect()] == [dt.date(2026, 5, 1)]


@pytest.mark.parametrize("spelling", ["file:{0}/payments", "{0}//payments", "{0}/x/../payments", "{0}/payments/part"])
def test_output_over_an_input_is_refused(spark, scratch_dir, spelling):
    names = ["order_headers", "order_lines", "tenders", "products", "payments", "order_log"]
    with pytest.raises(ValueError, match="overlaps"):
        reconcile.reconcile_orders_job(spark, {n: f"{scratch_dir}/{n}" for n in names}, None, spelling.format(scratch_dir))


def test_line_ids_keep_leading_zeros_apart(spark):
    keys = [("0012", "1"), ("12", "1"), ("12", "01"), ("012", "1"), ("1", "2"), ("9" * 15, "999"), ("9" * 16, "1"), ("A1", "1"), ("12", "1000")]
    ids = [r[0] for r in spark.createDataFrame(keys, "o string, l string").select(packed_line_id("o", "l", 42)).collect()]
    assert len(set(ids)) == len(keys)
    assert [i >= 0 for i in ids] == [True] * 6 + [False] * 3


def test_partitioned_write_gives_the_asked_number_of_files(spark, scratch_dir):
    rows = spark.range(3000).select("id", F.date_add(F.lit(AS_OF), (F.col("id") % 3).cast("int")).alias("day"))
    files.write_partitioned_files(rows, scratch_dir, "day", 4)
    assert [len(list(d.glob("*.parquet"))) for d in sorted(Path(scratch_dir).glob("day=*"))] == [4, 4, 4]
    assert spark.read.parquet(scratch_dir).count() == 3000


def test_sample_does_not_depend_on_the_file_split(spark, sf_mid):
    whole = Counter(trips.sample_trips(spark, sf_mid).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert Counter(trips.sample_trips(spark, sf_mid).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_counts_of_an_empty_table_are_zero(spark, scratch_dir):
    spark.createDataFrame([], "sku string").write.parquet(f"{scratch_dir}/order_lines.parquet")
    assert tuple(orders.sku_counts(spark, scratch_dir).first()) == (0, 0, 0, 0)


def test_delimited_text_keeps_breaks_and_markers(spark, scratch_dir):
    # Made-up texts that a delimited file could mangle.
    rows = [(1, "two\nlines"), (2, "\\N"), (3, "=\\N"), (4, None), (5, ""), (6, "a|b")]
    df = spark.createDataFrame(rows, "id int, name string")
    files.write_csv(files.protect_marker(df), scratch_dir, sep="|", null_value=files.NULL_MARKER)
    back = files.read_csv(spark, scratch_dir, schema=df.schema, sep="|", null_value=files.NULL_MARKER, multi_line=True)
    assert sorted(map(tuple, files.restore_marker(back).collect())) == rows


def test_clock_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00.5' AS t")
        assert df.select(_clock_text("t")).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("name", ["source_freshness", "reference_check"])
def test_source_checks_match_sql(spark, sf_small, odd_root, name):
    for root in (sf_small, odd_root):
        assert_same(getattr(freshness, name)(spark, root), duck(root), getattr(freshness, f"{name.upper()}_SQL"))
