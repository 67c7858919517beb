"""Extracts, customers, margins and replenishment against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orchard.jobs import customers, extracts, freshness, margins, replenishment
from orchard.sources.files import data_files
from orchard.sources.tables import read_tables
from tests.oracle import assert_same, duck

JOBS = {
    extracts.linked_extracts: extracts.LINKED_EXTRACTS_SQL, customers.customer_identities: customers.CUSTOMER_IDENTITIES_SQL,
    margins.gross_margin: margins.GROSS_MARGIN_SQL, replenishment.replenishment_plan: replenishment.REPLENISHMENT_PLAN_SQL,
}


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_match_sql(spark, request, job, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), JOBS[job])


def test_extracted_rows_belong_together(spark, sf_mid, scratch_dir):
    tables = read_tables(spark, sf_mid, *extracts.KEY_COLUMNS)
    for n in (200, 20):  # the second run replaces the first
        extracts.write_linked_extracts(spark, tables, n, scratch_dir)
    small = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in tables}
    assert all(len(data_files(spark, f"{scratch_dir}/{name}")) == 1 and small[name].schema == tables[name].schema for name in tables)
    assert 20 <= small["order_headers"].select("order_number").distinct().count() < 60

    def orphans(of, source, column, target, key):
        counts = freshness.reference_counts(of[source], column, of[target], key, "").first()
        return counts["orphan_rows"]

    for reference in (("order_lines", "order_number", "order_headers", "order_number"), ("order_lines", "original_order_number", "order_headers", "order_number")):
        source = tables | {"order_lines": tables["order_lines"].join(small["order_lines"].select("order_number").distinct(), "order_number", "left_semi")}
        assert orphans(small, *reference) == orphans(source, *reference)


def test_people_by_hand(spark):
    rows = [("a", 1, 50), ("b", 2, 50), ("c", 2, 60), ("c", 2, 60), ("d", None, 70), ("e", None, None), ("f", 50, None)]
    got = customers.identify_customers(spark.createDataFrame(rows, "order_number string, customer_id bigint, loyalty_id bigint"))
    assert {tuple(r) for r in got.collect()} == {
        *((kind, i, 1, 4, 3) for kind, i in (("customer", 1), ("customer", 2), ("loyalty", 50), ("loyalty", 60))), ("loyalty", 70, 70, 1, 1), ("customer", 50, 50, 1, 1),
    }


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_reach_is_close_and_loading_again_changes_nothing(spark, request, which, scratch_dir):
    headers = spark.read.parquet(f"{request.getfixturevalue(which)}/order_headers.parquet")
    cut = dt.datetime(2026, 5, 12)
    for part in (headers.filter(headers.transaction_ts >= cut), headers.filter(headers.transaction_ts < cut), headers.filter(headers.transaction_ts < cut)):
        customers.save_summaries(part, scratch_dir)
    got = {tuple(r)[:3]: r.customers for r in customers.reach(spark.read.parquet(scratch_dir)).collect()}
    exact = duck(request.getfixturevalue(which)).sql(" UNION ALL ".join(
        f"SELECT '{unit}', date_trunc('{unit}', transaction_ts)::DATE AS d, store AS s, count(DISTINCT customer_id) FROM order_headers GROUP BY GROUPING SETS ((d, s), (d))"
        for unit in customers.PERIODS
    )).fetchall()
    assert set(got) == {row[:3] for row in exact}
    close = [abs(got[row[:3]] - row[3]) <= max(1, 0.05 * row[3]) for row in exact]
    assert sum(close) >= 0.95 * len(close)


def test_joins_by_order_number_need_no_shuffle(spark, sf_small):
    t = read_tables(spark, sf_small, "order_headers", "order_lines")
    spark.sql("CREATE DATABASE IF NOT EXISTS stored_orders")
    headers, lines = map(spark.table, margins.save_order_tables(spark, t["order_headers"], t["order_lines"], "stored_orders"))
    joined = headers.hint("merge").join(lines, "order_number").groupBy("order_number").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert "updated_ts" in spark.sql("DESCRIBE TABLE EXTENDED stored_orders.order_headers updated_ts").first()[1]


def test_allocation_by_hand(spark):
    day = dt.date(2026, 5, 28)
    active = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (4, 9), (5, 9)], "location bigint, sku int")
    locations = spark.createDataFrame([(i, "Y", "N", "N", None) for i in range(1, 5)] + [(5, "N", "N", "N", None), (8, "N", "N", "Y", "east"), (9, "N", "N", "Y", "west")],
                                      "location bigint, is_sales string, is_damage string, is_online string, dc_name string")
    snapshot = spark.createDataFrame([(day, 8, 9, 7, 0), (day, 9, 9, -3, 0), (day, 1, 9, 1, 1), (day, 4, 9, None, 50)],
                                     "business_date date, location bigint, sku int, available_units int, in_transit_quantity int")
    sold = spark.createDataFrame([("1", "9", 6.0), ("2", "9", 4.0), ("3", "9", 4.0), ("4", "9", 4.0)], "store string, sku_code string, sold_units double")
    got = {r.location: tuple(r)[2:] for r in replenishment.plan_replenishment(active, locations, snapshot, sold).collect()}
    assert got == {1: (6.0, 2, 4.0, 4.0), 2: (4.0, 0, 4.0, 3.0), 3: (4.0, 0, 4.0, 0.0), 4: (4.0, 50, 0.0, 0.0)}
