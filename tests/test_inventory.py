"""Inventory snapshot and stock jobs against SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orchard.jobs import inventory as jobs
from orchard.plans import inventory as plan
from tests.oracle import assert_same, duck

CASES = [
    ("in_transit_quantity", jobs.IN_TRANSIT_QUANTITY_SQL),
    ("transfer_quantity", jobs.TRANSFER_QUANTITY_SQL),
    ("vendor_unit_cost", jobs.VENDOR_UNIT_COST_SQL),
    ("opening_balance", jobs.OPENING_BALANCE_SQL),
    ("active_assortment", jobs.ACTIVE_ASSORTMENT_SQL),
    ("stock_flags", jobs.STOCK_FLAGS_SQL),
    ("dc_pool", jobs.DC_POOL_SQL),
    ("stock_flags_pooled", jobs.STOCK_FLAGS_POOLED_SQL),
    ("flagged_stock_rows", jobs.FLAGGED_STOCK_ROWS_SQL),
    ("row_count_gate", jobs.ROW_COUNT_GATE_SQL),
    ("assortment_refresh", jobs.ASSORTMENT_REFRESH_SQL),
    ("stock_gap_fill", jobs.STOCK_GAP_FILL_SQL),
    ("compare_snapshots", jobs.COMPARE_SNAPSHOTS_SQL),
    ("stock_day_changes", jobs.STOCK_DAY_CHANGES_SQL),
    ("stock_row_numbers", jobs.STOCK_ROW_NUMBERS_SQL),
    ("stock_partitioned_write", jobs.STOCK_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_snapshot_matches_sql_except_run_time(spark, request, which):
    root = request.getfixturevalue(which)
    snap = jobs.inventory_snapshot(spark, root)
    assert snap.filter(F.col("created_at").isNull()).count() == 0
    assert_same(snap.drop("created_at"), duck(root), jobs.INVENTORY_SNAPSHOT_SQL)
