"""Decisions the pipelines take on edge cases, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.jobs import reconcile as rjobs
from orchard.operators.incremental import next_marks
from orchard.operators.joins import join_null_safe, join_with_sentinel
from orchard.operators.quality import compare_tables
from orchard.operators.windows import global_row_number
from orchard.plans import inventory as inv
from orchard.sources.files import read_or_empty
from orchard.sources.tables import read_table

RECONCILE_INPUTS = ["order_headers", "order_lines", "tenders", "products", "payments", "order_log"]


def _copy_inputs(spark, root: str) -> dict[str, str]:
    work = tempfile.mkdtemp(prefix="orchard-inputs-")
    paths = {}
    for name in RECONCILE_INPUTS:
        paths[name] = f"{work}/{name}"
        read_table(spark, root, name).write.parquet(paths[name])
    return paths


def test_reconcile_refuses_output_inside_an_input(spark, sf_small):
    inputs = _copy_inputs(spark, sf_small)
    with pytest.raises(ValueError, match="overlaps"):
        rjobs.reconcile_orders_job(spark, inputs, None, f"{inputs['payments']}/out")
    with pytest.raises(ValueError, match="overlaps"):
        rjobs.reconcile_orders_job(spark, inputs, f"{inputs['tenders']}/../hist", os.path.dirname(inputs["tenders"]))
    assert "out" not in os.listdir(inputs["payments"])


def test_reconcile_gives_all_three_row_kinds_and_one_row_per_key(spark, sf_small):
    inputs = _copy_inputs(spark, sf_small)
    out = rjobs.reconcile_orders_job(spark, inputs, None, tempfile.mkdtemp(prefix="orchard-out-") + "/t")
    kinds = {r.kind for r in out.select(rjobs.plan.row_kind().alias("kind")).distinct().collect()}
    assert kinds == {"matched", "log_only", "retailer_only"}
    assert out.groupBy(*rjobs.plan.OUTPUT_KEY).count().filter("count > 1").count() == 0
    assert len(out.columns) == 23


def test_only_a_missing_history_is_empty(spark):
    work = tempfile.mkdtemp(prefix="orchard-hist-")
    assert read_or_empty(spark, f"{work}/absent", "a int").count() == 0
    os.makedirs(f"{work}/broken")
    # Made-up damaged file standing in for a corrupt history table.
    with open(f"{work}/broken/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_or_empty(spark, f"{work}/broken", "a int").collect()


def test_marks_never_move_back(spark):
    old = spark.createDataFrame(
        [("payments", "loaded_ts", dt.datetime(2026, 5, 20)), ("order_log", "loaded_ts", dt.datetime(2026, 5, 10))],
        "table_name string, column_name string, value timestamp_ntz",
    )
    pay = spark.createDataFrame([(dt.datetime(2026, 5, 18),)], "loaded_ts timestamp_ntz")  # only retries
    log = spark.createDataFrame([(dt.datetime(2026, 5, 12),), (None,)], "loaded_ts timestamp_ntz")
    empty = spark.createDataFrame([], "loaded_ts timestamp_ntz")
    got = {r.table_name: r.value for r in next_marks(
        {"payments": (pay, "loaded_ts"), "order_log": (log, "loaded_ts"), "new_table": (empty, "loaded_ts")}, old).collect()}
    assert got == {"payments": dt.datetime(2026, 5, 20), "order_log": dt.datetime(2026, 5, 12)}


def test_snapshot_keeps_stock_grain_with_repeated_transfer_types(spark, sf_small):
    inputs = inv.InventoryInputs(**{n: read_table(spark, sf_small, n) for n in ("stock", "locations", "transfers", "products")})
    day = dt.date(2026, 5, 28)
    key = inputs.stock.filter(F.col("business_date") == day).select(*inv.STOCK_KEY).first()
    # Made-up transfer lines for one stock key: two non-transit types, one
    # transit line, a repeat and a null type that counts in neither sum.
    extra = spark.createDataFrame(
        [(key.company, key.location, key.sku, q, "2", t, f"X{i}", day)
         for i, (q, t) in enumerate([(5, "01"), (7, "05"), (11, "08"), (5, "01"), (13, None)])],
        inputs.transfers.schema,
    )
    more = inv.InventoryInputs(inputs.stock, inputs.locations, inputs.transfers.unionByName(extra), inputs.products)
    before = inv.inventory_snapshot(inputs, day, None)
    after = inv.inventory_snapshot(more, day, None)
    stock_rows = inputs.stock.filter(F.col("business_date") == day).distinct().count()
    assert before.count() == after.count() == stock_rows
    assert after.groupBy("location", "sku").count().filter("count > 1").count() == 0

    def qty(df, c):
        return df.filter((F.col("location") == key.location) & (F.col("sku") == key.sku)).first()[c]

    assert qty(after, "transfer_quantity") - qty(before, "transfer_quantity") == 5 + 7 + 5
    assert qty(after, "in_transit_quantity") - qty(before, "in_transit_quantity") == 11


def test_compare_tables_null_safe_unless_strict(spark):
    old = spark.createDataFrame([(1, None, 2.0), (2, "a", None), (2, "a", None)], "k int, s string, m double")
    new = spark.createDataFrame([(1, None, 2.0), (2, "a", None), (3, "b", 1.0)], "k int, s string, m double")
    lax = compare_tables(old, new, ["k", "s"], ["m"]).first()
    strict = compare_tables(old, new, ["k", "s"], ["m"], strict=True).first()
    assert (lax.old_rows, lax.new_rows, lax.equal_pairs) == (3, 3, 3)
    assert strict.equal_pairs == 0


def test_null_safe_join_and_sentinel_differ_on_null_text(spark):
    left = spark.createDataFrame([(None, 1), ("null", 2), ("x", 3)], "code string, l int")
    right = spark.createDataFrame([(None, 10), ("x", 30)], "code string, r int")
    safe = sorted((r.l, r.r) for r in join_null_safe(left, right, ["code"]).collect())
    sentinel = sorted((r.l, r.r) for r in join_with_sentinel(left, right, ["code"], "null").collect())
    assert safe == [(1, 10), (3, 30)]
    assert sentinel == [(1, 10), (2, 10), (3, 30)]


def test_row_numbers_do_not_depend_on_partitioning(spark, sf_small):
    stock = read_table(spark, sf_small, "stock").distinct()
    order = ["business_date", "company", "location", "sku"]
    runs = [
        sorted(tuple(r) for r in global_row_number(stock.repartition(p), order, partitions=n).select(
            "row_number", *order).collect())
        for p, n in [(1, 1), (5, 3), (3, 7)]
    ]
    assert runs[0] == runs[1] == runs[2]
    assert [r[0] for r in runs[0]] == list(range(1, stock.count() + 1))


@pytest.mark.parametrize("n", [7, 100000])
def test_restamp_copies_min_n_base_rows(spark, sf_small, n):
    from collections import Counter

    from orchard.jobs import inventory as ijobs

    snap = ijobs.inventory_snapshot(spark, sf_small)
    out = ijobs.snapshot_restamp_job(spark, snap, ijobs.AS_OF, tempfile.mkdtemp(prefix="orchard-restamp-") + "/t", n)
    cols = ["location", "sku", "available_units", "ending_units", "in_transit_quantity"]
    base = Counter(tuple(r) for r in snap.select(*cols).collect())
    by_day = {d: Counter() for d in (dt.date(2026, 5, 28), dt.date(2026, 5, 27))}
    for r in out.collect():
        by_day[r.business_date][tuple(r[c] for c in cols)] += 1
    assert by_day[dt.date(2026, 5, 28)] == base
    copy = by_day[dt.date(2026, 5, 27)]
    assert sum(copy.values()) == min(n, sum(base.values()))
    assert not copy - base


def test_client_roster_matches_brute_force(spark, sf_small):
    from orchard.jobs import orders as ojobs

    headers = read_table(spark, sf_small, "order_headers").collect()
    latest = {}
    for h in headers:
        if h.order_number not in latest or h.updated_ts > latest[h.order_number].updated_ts:
            latest[h.order_number] = h
    lines = {tuple(r) for r in read_table(spark, sf_small, "order_lines").collect()}
    cols = read_table(spark, sf_small, "order_lines").columns
    baskets: dict = {}
    for line in lines:
        rec = dict(zip(cols, line))
        baskets.setdefault(rec["order_number"], [])
        if rec["sku"] is not None:
            baskets[rec["order_number"]].append(rec["sku"])
    want = {(latest[o].customer_id, latest[o].loyalty_id, tuple(sorted(b))) for o, b in baskets.items() if o in latest}
    got = ojobs.client_roster(spark, sf_small).collect()
    assert {(r.customer_id, r.loyalty_id, tuple(r.basket)) for r in got} == want
    assert len(got) == len(want)
    assert sorted(r.row_number for r in got) == list(range(1, len(want) + 1))
    assert all(r.basket_size == len(r.basket) for r in got)


def test_open_orders_rules(spark):
    from orchard.plans import reconcile as plan

    # Made-up orders: reported and unreported channel orders, an order in
    # both channels, returns of a channel original and a non-channel order.
    headers = spark.createDataFrame(
        [("A1", "alpha app"), ("A2", "ALPHA"), ("AB", "alpha and beta"), ("W1", "web"), ("R1", "store"),
         ("R2", "store"), ("C1", "alpha"), ("N1", "Beta"), ("X1", None)],
        "order_number string, subtype string",
    )
    lines = spark.createDataFrame(
        [("A1", None, "S"), ("A2", None, "S"), ("AB", None, "S"), ("W1", None, "S"), ("R1", "A1", "R"),
         ("R2", "A1", "R"), ("C1", None, "S"), ("N1", None, "S"), ("X1", "W1", "R")],
        "order_number string, original_order_number string, transaction_type string",
    )
    codes = spark.createDataFrame([("C1", "K1"), ("A1", "K9")], "order_number string, approval_code string")
    history = spark.createDataFrame(
        [("alpha", "A1"), ("alpha", "AB"), ("alpha", "R2"), ("alpha", "C1"), ("beta", "N1"), ("beta", None)],
        "channel string, order_number string",
    )
    # Made-up log batch: one channel A payment with code K1, one channel B
    # log row naming N1 and one naming no order.
    payments = spark.createDataFrame(
        [(1, "K1", "700", None, None, dt.datetime(2026, 5, 20), None)],
        "log_order_id bigint, approval_code string, store string, transaction_ts timestamp_ntz, "
        "transaction_date date, loaded_ts timestamp_ntz, log_user_id string",
    )
    order_log = spark.createDataFrame(
        [(2, "N1", dt.datetime(2026, 5, 20)), (3, None, dt.datetime(2026, 5, 20))],
        "log_order_id bigint, order_number string, loaded_ts timestamp_ntz",
    )
    r = plan.CleanRetail(headers, lines, codes, None)
    got = {row.order_number for row in plan.open_orders(r, history, payments, order_log).collect()}
    assert got == {"A2", "AB", "R1", "C1", "N1"}


def test_diff_tables_kinds_with_nulls(spark):
    from orchard.operators.quality import diff_tables

    old = spark.createDataFrame([(1, 5, None), (2, 3, 1.0), (3, 1, 2.0)], "k int, a int, b double")
    new = spark.createDataFrame([(1, 5, None), (2, 4, 1.0), (4, 0, None)], "k int, a int, b double")
    got = {r.k: (r.change, r.old_a, r.new_a) for r in diff_tables(old, new, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("unchanged", 5, 5), 2: ("changed", 3, 4), 3: ("removed", 1, None), 4: ("added", None, 0)}
