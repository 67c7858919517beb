"""Order reports, feeds, file round trips and catalog jobs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from orchard.jobs import files, orders
from orchard.sources import catalog
from orchard.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (orders, "latest_header_versions", orders.LATEST_HEADER_VERSIONS_SQL),
    (orders, "store_line_stats", orders.STORE_LINE_STATS_SQL),
    (orders, "sku_counts", orders.SKU_COUNTS_SQL),
    (orders, "order_sku_lists", orders.ORDER_SKU_LISTS_SQL),
    (orders, "store_day_sales_sql", orders.STORE_DAY_SALES_SQL),
    (orders, "order_timestamp_drift", orders.ORDER_TIMESTAMP_DRIFT_SQL),
    (orders, "brand_scorecard", orders.BRAND_SCORECARD_SQL),
    (orders, "units_amount_correlation", orders.UNITS_AMOUNT_CORRELATION_SQL),
    (orders, "header_feed_fields", orders.HEADER_FEED_FIELDS_SQL),
    (files, "trips_json_round_trip", files.TRIPS_JSON_ROUND_TRIP_SQL),
    (files, "trips_rebalanced_write", files.TRIPS_REBALANCED_WRITE_SQL),
    (files, "locations_csv_round_trip", files.LOCATIONS_CSV_ROUND_TRIP_SQL),
    (files, "extract_subsets", files.EXTRACT_SUBSETS_SQL),
    (files, "catalog_tables", files.CATALOG_TABLES_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, mod, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "lz4", "snappy", "deflate"])
def test_json_codecs_round_trip(spark, sf_small, codec):
    got = files.trips_json_round_trip(spark, sf_small, codec)
    assert_same(got, duck(sf_small), "SELECT * FROM trips")


def test_rebalanced_file_counts(spark, sf_mid):
    from orchard.sources.files import data_files, write_rebalanced

    trips = spark.read.parquet(f"{sf_mid}/trips.parquet")
    out = os.path.join(spark.sparkContext.getCheckpointDir(), "rebalanced-case")
    write_rebalanced(trips, out, 8)
    assert len(data_files(spark, out)) == 8
    counts = spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()
    sizes = sorted(r["count"] for r in counts)
    assert sizes[-1] - sizes[0] <= 1
    write_rebalanced(trips, out, 3, merge=True)
    assert len(data_files(spark, out)) <= 3


def test_extract_writes_one_file_per_table(spark, sf_mid, scratch_dir):
    tables = {t: spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in files.EXTRACT_TABLES}
    files.extract_subsets_job(spark, tables, 1000, scratch_dir).collect()
    for t in files.EXTRACT_TABLES:
        assert len(glob.glob(f"{scratch_dir}/{t}/part-*")) == 1


def test_catalog_kinds_and_drop_keeps_files(spark, sf_mid, scratch_dir):
    before = spark.catalog.currentDatabase()
    loc = spark.read.parquet(f"{sf_mid}/locations.parquet")
    path = f"{scratch_dir}/ext"
    rows = catalog.store_locations_tables(spark, loc, path, database="case_db").count()
    assert rows == loc.filter(F.col("is_sales") == "Y").count()
    assert catalog.table_kind(spark, "case_db.store_locations") == "EXTERNAL"
    assert catalog.table_kind(spark, "case_db.locations") == "MANAGED"
    spark.sql("DROP TABLE case_db.store_locations")
    assert glob.glob(f"{path}/part-*")
    assert spark.catalog.currentDatabase() == before


def test_approx_customers_close_to_exact(spark, sf_mid):
    got = {r["store"]: r for r in orders.approx_customers_per_store(spark, sf_mid).collect()}
    con = duck(sf_mid)
    exact = con.sql(
        "SELECT store, count(DISTINCT order_number), count(DISTINCT customer_id) FROM order_headers GROUP BY store"
    ).fetchall()
    assert len(got) == len(exact)
    for store, orders_n, customers in exact:
        assert got[store]["exact_orders"] == orders_n
        if customers == 0:
            assert got[store]["approx_customers"] == 0
        else:
            assert abs(got[store]["approx_customers"] - customers) <= max(2, 0.05 * customers)


def test_tax_feed_sample_repeatable(spark, sf_mid):
    a = orders.derive_tax_feed(spark, sf_mid)
    b = orders.derive_tax_feed(spark, sf_mid)
    ka = sorted(r["order_number"] for r in a.collect())
    assert ka == sorted(r["order_number"] for r in b.collect())
    assert set(r["batch"] for r in a.collect()) == {"20260529"}
    n = spark.read.parquet(f"{sf_mid}/order_headers.parquet").distinct().count()
    assert abs(len(ka) / n - 0.1) < 0.03


def test_extend_feed_ids_distinct_and_stable(spark, sf_mid):
    a = orders.extend_sales_feed(spark, sf_mid)
    rows = a.collect()
    keys = {(r["order_number"], r["line_number"]) for r in rows}
    assert len({r["feed_id"] for r in rows}) == len(keys)
    b = {(r["order_number"], r["line_number"]): (r["fulfilment"], r["gift_wrap"], r["feed_id"])
         for r in orders.extend_sales_feed(spark, sf_mid).repartition(3).collect()}
    assert all(b[(r["order_number"], r["line_number"])] == (r["fulfilment"], r["gift_wrap"], r["feed_id"]) for r in rows)
    modes = {}
    for r in rows:
        modes[r["fulfilment"]] = modes.get(r["fulfilment"], 0) + 1
    assert set(modes) == {"PICKUP", "SHIP", "COURIER"}
    assert min(modes.values()) > 0.25 * len(rows)


def test_client_roster_numbers_gap_free(spark, sf_mid):
    r = orders.client_roster(spark, sf_mid)
    nums = sorted(x["row_number"] for x in r.collect())
    assert nums == list(range(1, len(nums) + 1))


def test_tax_feed_keeps_about_a_tenth(spark):
    from tests.conftest import data_root

    root = str(data_root() / "sf0.1")
    rows = read_table(spark, root, "order_headers").distinct().count()
    kept = orders.derive_tax_feed(spark, root).count()
    assert rows >= 10_000
    assert abs(kept / rows - 0.1) <= 0.02
