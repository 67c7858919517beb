"""Which partitions a merge into the reconciliation table changes."""

from __future__ import annotations

import datetime as dt

from orchard.jobs import reconcile as jobs
from orchard.plans import reconcile as plan


def rows(spark, *given):
    """Output rows of channel alpha from (log order, order, time, flag)."""
    names = [f.split()[0] for f in plan.OUTPUT_SCHEMA.split(", ")]
    filled = [{"channel": "alpha", "log_order_id": i, "order_number": o, "transaction_ts": t, "reconcile_flag": f} for i, o, t, f in given]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], plan.OUTPUT_SCHEMA)


def test_only_partitions_with_a_difference_change(spark):
    before = rows(spark, (1, None, "2026-05-01 08:00:00", "N"), (2, "b", "2026-05-02 08:00:00", "Y"), (None, "c", "2026-05-03 08:00:00", "N"), (4, "d", None, "N"))
    latest = rows(spark, (1, None, "2026-05-01 08:00:00", "N"), (4, "d", "2026-05-04 08:00:00", "Y"), (5, "c", "2026-05-05 08:00:00", "Y"))
    changed = {tuple(r) for r in plan.changed_partitions(before, latest).collect()}
    assert changed == {("alpha", d and dt.date(2026, 5, d)) for d in (None, 3, 4, 5)}


def test_first_load_looks_for_no_emptied_partition(spark, scratch_dir):
    plan.with_sale_day(rows(spark, (1, "a", "2026-05-01 08:00:00", "N"))).write.parquet(f"{scratch_dir}/loads/1/rows")
    # There is no list of partitions here to compare with.
    jobs._apply_load(spark, f"{scratch_dir}/loads/1", f"{scratch_dir}/rows", False)
    assert [r.log_order_id for r in jobs.read_reconciled(spark, scratch_dir).collect()] == [1]


def test_merge_keeps_rows_without_numbers(spark):
    at = "2026-05-01 08:00:00"
    before = rows(spark, (None, None, at, "N"), (None, "a", at, "N"), (None, "b", at, "N"), (1, None, at, "N"), (2, "c", at, "Y"), (3, "a", at, "Y"))
    latest = rows(spark, (1, None, at, "N"), (4, "a", at, "Y"), (None, "b", None, "N"), (2, None, None, "N"))
    got = {(r.log_order_id, r.order_number, r.transaction_ts) for r in plan.merge_outputs(before, latest).collect()}
    assert got == {(None, None, at), (None, "b", None), (1, None, at), (2, None, None), (3, "a", at), (4, "a", at)}


def test_partition_that_loses_its_last_row_is_emptied(spark, scratch_dir):
    table, load = f"{scratch_dir}/rows", f"{scratch_dir}/loads/2"
    before = rows(spark, (1, None, None, "N"), (2, "b", "2026-05-02 08:00:00", "Y"), (3, "c", "2026-05-03 08:00:00", "N"))
    plan.with_sale_day(before).write.partitionBy(*plan.PARTITION_COLS).parquet(table)
    latest = rows(spark, (1, "a", "2026-05-02 09:00:00", "Y"), (3, "c", "2026-05-02 10:00:00", "Y"))
    inside = plan.with_sale_day(plan.merge_outputs(before, latest))
    inside.write.parquet(f"{load}/rows")
    plan.changed_partitions(before, latest).write.parquet(f"{load}/partitions")
    for _ in range(2):
        jobs._apply_load(spark, load, table)
        got = jobs.read_reconciled(spark, scratch_dir).select("log_order_id", "sale_day").collect()
        assert {tuple(r) for r in got} == {(i, dt.date(2026, 5, 2)) for i in (1, 2, 3)} and len(got) == 3
