"""Reconciliation steps against their SQL statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orchard.jobs import reconcile as jobs
from orchard.plans import reconcile as plan
from orchard.sources.tables import read_table
from orchard.sources.workspace import work_dir
from tests.oracle import assert_same, duck
from tests.scans import tables_read

CASES = [
    ("channel_a_log", jobs.CHANNEL_A_LOG_SQL),
    ("channel_b_log", jobs.CHANNEL_B_LOG_SQL),
    ("union_channel_logs", jobs.UNION_CHANNEL_LOGS_SQL),
    ("channel_sales", jobs.CHANNEL_SALES_SQL),
    ("channel_returns", jobs.CHANNEL_RETURNS_SQL),
    ("tendered_lines", jobs.TENDERED_LINES_SQL),
    ("match_by_approval", jobs.MATCH_BY_APPROVAL_SQL),
    ("match_by_order_number", jobs.MATCH_BY_ORDER_NUMBER_SQL),
    ("retailer_only_orders", jobs.RETAILER_ONLY_ORDERS_SQL),
    ("reconcile_orders", jobs.RECONCILE_ORDERS_SQL),
    ("reconcile_counts", jobs.RECONCILE_COUNTS_SQL),
    ("approval_code_join_kinds", jobs.APPROVAL_CODE_JOIN_KINDS_SQL),
    ("rows_after_default_mark", jobs.ROWS_AFTER_MARK_SQL),
    ("history_or_empty", jobs.HISTORY_OR_EMPTY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)


def test_only_channel_lines_are_staged(spark, sf_small):
    staged = {}

    def stage(df, name):
        staged[name] = df
        return df

    pay, log = (read_table(spark, sf_small, name) for name in ("payments", "order_log"))
    plan.reconcile_orders(jobs.retail_tables(spark, sf_small), pay, log, stage=stage)
    used = F.lit(False)
    for ch in plan.CHANNELS:
        used = used | F.col(plan.own_flag(ch)) | F.col(plan.original_flag(ch))
    lines = staged["attached_lines"]
    assert not lines.isEmpty() and lines.filter(~used).isEmpty()


def test_run_with_history_reads_all_lines_once_per_step(spark, sf_small):
    write, reads = jobs.staged_in(spark, work_dir(spark, "reads")), {}

    def stage(df, name):
        reads[name] = tables_read(df)
        return write(df, name)

    pay, log = (read_table(spark, sf_small, name) for name in ("payments", "order_log"))
    history = write(plan.reconcile_orders(jobs.retail_tables(spark, sf_small), pay, log).limit(100), "history")
    plan.reconcile_orders(jobs.retail_tables(spark, sf_small), pay, log, history, stage=stage)
    assert reads["open_orders"]["order_lines.parquet"] == reads["open_orders"]["history"] == 1
    assert reads["open_lines"]["order_lines.parquet"] == 1 and not reads["attached_lines"]["order_lines.parquet"]


def test_open_orders_select_no_line_without_order_number(spark):
    headers = spark.createDataFrame([(None, "alpha"), ("A", "alpha"), ("B", "beta"), ("S", None)], "order_number string, subtype string")
    lines = spark.createDataFrame(
        [(None, "A", "R"), ("S", "A", "R"), ("S", None, "R"), ("B", "A", None), (None, None, "S"), ("A", None, "S")],
        "order_number string, original_order_number string, transaction_type string",
    )
    codes = spark.createDataFrame([(None, "K")], "order_number string, approval_code string")
    history = spark.createDataFrame([("alpha", "A"), ("alpha", "B"), (None, "S"), ("beta", None)], "channel string, order_number string")
    payments, order_log = (spark.createDataFrame([], ", ".join(f"{c} string" for c in cols)) for cols in (plan.CHANNEL_A_LOG_COLS, plan.CHANNEL_B_LOG_COLS))
    r = plan.CleanRetail(headers, lines, codes, None)
    kept = plan.restrict_to(r, plan.open_orders(r, history, payments, order_log)).lines.collect()
    assert sorted(map(tuple, kept), key=repr) == [("B", "A", None), ("S", "A", "R"), ("S", None, "R")]
