"""Staff reports, delivered-text readers, header patching and the scaled
export, on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.jobs import files, orders, trips
from orchard.plans import reports
from orchard.plans.repair import conform_schema
from orchard.sources.files import write_csv

D = dt.date


@pytest.fixture()
def staff(spark):
    # Made-up staff tables with boundary hire dates and a missing one.
    employees = spark.createDataFrame(
        [(1, D(1999, 1, 1)), (2, D(1999, 1, 2)), (3, D(1999, 12, 31)), (4, D(2000, 1, 1)), (5, None), (6, D(1999, 6, 1))],
        "emp_no bigint, hire_date date",
    )
    dept_emp = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 20), (5, 20), (6, 30)], "emp_no bigint, dept_no int")
    # Employee 2 has three salary rows and employee 3 one: the department
    # mean is over rows, so 2's rows weigh three times.
    salaries = spark.createDataFrame(
        [(1, 999.0), (2, 100.0), (2, 100.0), (2, 400.0), (3, 200.0), (4, 5000.0), (5, 7000.0), (6, 200.0)],
        "emp_no bigint, salary double",
    )
    departments = spark.createDataFrame([(10, "Sales"), (20, "Ops"), (30, "Bar")], "dept_no int, dept_name string")
    return dict(employees=employees, dept_emp=dept_emp, salaries=salaries, departments=departments)


def test_cohort_count_excludes_both_ends_and_nulls(spark, staff):
    got = reports.cohort_count(spark, staff["employees"], D(1999, 1, 1), D(2000, 1, 1)).collect()
    assert [tuple(r) for r in got] == [(3,)]


def test_cohort_pay_is_a_mean_over_salary_rows(spark, staff):
    got = reports.cohort_pay_by_department(spark, **staff, start=D(1999, 1, 1), end=D(2000, 1, 1))
    assert sorted(tuple(r) for r in got.collect()) == [("Bar", 1, 200.0), ("Ops", 1, 200.0), ("Sales", 3, 200.0)]


def test_best_paying_ties_go_to_smallest_name(spark, staff):
    got = reports.best_paying_department(spark, **staff, start=D(1999, 1, 1), end=D(2000, 1, 1)).collect()
    assert [tuple(r) for r in got] == [("Bar", 200.0)]


def test_best_paying_empty_cohort_has_no_row(spark, staff):
    assert reports.best_paying_department(spark, **staff, start=D(2010, 1, 1), end=D(2011, 1, 1)).count() == 0


def test_zone_lines_parse(spark):
    path = tempfile.mkdtemp(prefix="orchard-zones-")
    # Made-up zone lines: a header in the middle, a comma and quotes inside
    # names, a non-integer id and empty fields.
    lines = [
        "1|Queens|Jamaica Bay, east|Boro Zone",
        "zone_id|borough|zone|service_zone",
        "2||Nowhere|",
        "x3|Bronx|Bad id|Yellow",
        '4|Manhattan|"Quoted" place|Yellow Zone',
        "5|Staten Island|Ärger|",
    ]
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted((tuple(r) for r in files.zones_from_text(spark, path).collect()), key=repr)
    assert got == sorted([
        (1, "Queens", "Jamaica Bay, east", "Boro Zone"),
        (2, None, "Nowhere", None),
        (None, "Bronx", "Bad id", "Yellow"),
        (4, "Manhattan", '"Quoted" place', "Yellow Zone"),
        (5, "Staten Island", "Ärger", None),
    ], key=repr)


def test_conform_schema_nulls_what_does_not_parse(spark):
    df = spark.createDataFrame(
        [("7", "12.345", "abc"), ("x", "1e3", None), (None, "99999999999.99", "3")], "a string, b string, c string")
    got = conform_schema(df, "a int, b decimal(12,2), d string, c int").collect()
    assert [tuple(r) for r in got] == [
        (7, decimal.Decimal("12.35"), None, None),
        (None, decimal.Decimal("1000.00"), None, None),
        (None, None, None, 3),
    ]


def test_order_lines_csv_keeps_repeats_and_nulls_bad_values(spark):
    path = tempfile.mkdtemp(prefix="orchard-lines-")
    # Made-up order lines, one of them repeated and one with broken numbers.
    rows = [
        ("100", "1", "2001", None, "S", "2", "0.50", "0", "10.25"),
        ("100", "1", "2001", None, "S", "2", "0.50", "0", "10.25"),
        ("101", "one", "2002", "99", "R", "-1", "n/a", "0", "-3.10"),
    ]
    cols = "order_number string, line_number string, sku string, original_order_number string, " \
           "transaction_type string, units string, tax string, discount string, line_total string"
    write_csv(spark.createDataFrame(rows, cols), path, header=True)
    got = files.order_lines_from_csv(spark, path)
    assert got.schema.simpleString() == (
        "struct<order_number:string,line_number:int,sku:string,original_order_number:string,"
        "transaction_type:string,units:decimal(12,2),tax:decimal(12,2),discount:decimal(12,2),"
        "line_total:decimal(12,2)>")
    vals = sorted((tuple(None if v is None else str(v) for v in r) for r in got.collect()), key=repr)
    assert vals == sorted([
        ("100", "1", "2001", None, "S", "2.00", "0.50", "0.00", "10.25"),
        ("100", "1", "2001", None, "S", "2.00", "0.50", "0.00", "10.25"),
        ("101", None, "2002", "99", "R", "-1.00", None, "0.00", "-3.10"),
    ], key=repr)


def _json_lines(path: str) -> None:
    # Made-up order lines with one cut-off line in the middle.
    lines = [
        '{"order_number": "1", "line_number": "1", "units": 2.0, "line_total": 4.5}',
        '{"order_number": "2", "line_number": "1", "sku": "77", "tax": 0.1',
        '{"line_total": -1.0, "order_number": "3", "line_number": "2", "transaction_type": "R"}',
    ]
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")


@pytest.mark.parametrize("mode,rows", [("permissive", 3), ("dropmalformed", 2)])
def test_order_lines_json_modes(spark, mode, rows):
    path = tempfile.mkdtemp(prefix="orchard-json-")
    _json_lines(path)
    got = files.order_lines_from_json(spark, path, mode).collect()
    assert len(got) == rows
    assert ("3", "2", "R", -1.0) in [(r.order_number, r.line_number, r.transaction_type, r.line_total) for r in got]
    if mode == "permissive":
        assert sum(all(v is None for v in r) for r in got) == 1


def test_order_lines_json_failfast_fails(spark):
    path = tempfile.mkdtemp(prefix="orchard-json-")
    _json_lines(path)
    with pytest.raises(Exception):
        files.order_lines_from_json(spark, path, "failfast").collect()


def test_patch_header_dates(spark):
    cols = ("order_number string, subtype string, store string, terminal string, transaction_number string, "
            "loyalty_id bigint, customer_id bigint, transaction_ts timestamp_ntz, created_ts timestamp_ntz, "
            "updated_ts timestamp_ntz, submit_date date")
    t0, t1, t2 = dt.datetime(2026, 5, 1, 9), dt.datetime(2026, 5, 2, 9), dt.datetime(2026, 5, 3, 9)
    # Made-up headers and corrections.
    base = spark.createDataFrame([
        ("A", "web", "700", "01", "1", None, 5, t0, t0, t0, None),
        ("B", None, "800", "02", "2", 9, None, t0, t0, t0, D(2026, 5, 1)),
        ("C", "kiosk", "700", "03", "3", 1, 1, t0, t0, t0, D(2026, 5, 1)),
    ], cols)
    fixes = spark.createDataFrame([
        ("A", D(2026, 5, 2), t1), ("A", D(2026, 5, 3), t2),  # two corrections: the latest wins
        ("B", None, t1),  # a null correction keeps the base value
        ("Z", D(2026, 5, 9), t2),  # unknown order: adds nothing
    ], "order_number string, submit_date date, updated_ts timestamp_ntz")
    once = orders.patch_header_dates(base, fixes)
    got = {r.order_number: (r.submit_date, r.updated_ts, r.subtype) for r in once.collect()}
    assert got == {"A": (D(2026, 5, 3), t2, "web"), "B": (D(2026, 5, 1), t1, None), "C": (D(2026, 5, 1), t0, "kiosk")}
    assert once.columns == base.columns
    twice = orders.patch_header_dates(once, fixes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_scaled_export_writes_one_csv_and_replaces_it(spark, sf_small):
    work = tempfile.mkdtemp(prefix="orchard-export-")
    zones = spark.read.parquet(f"{sf_small}/zones.parquet")
    write_csv(zones, f"{work}/zones", header=True)
    out = f"{work}/out"
    for _ in range(2):
        got = trips.ride_share_scaled_export(spark, f"{sf_small}/trips.parquet", f"{work}/zones", out).collect()
    data = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(data) == 1
    with open(os.path.join(out, data[0])) as f:
        text = f.read().splitlines()
    assert text[0] == "total" and len(text) == 2
    t = spark.read.parquet(f"{sf_small}/trips.parquet")
    n = t.join(zones, t.pickup_zone == zones.zone_id).count()
    mean = t.agg(F.avg("total_amount")).first()[0]
    w = 289623 / 331893
    assert got[0].total == pytest.approx(n * w * 0.05 * (0.3 * (0.6 * mean - 5) + 0.7 * 2), rel=1e-9)


def test_partitioned_jdbc_read_needs_bounds(spark):
    from orchard.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db/hr", "salaries", partition_column="emp_no", lower=1)


def test_header_feed_fields_edge_cases(spark):
    from orchard.plans.repair import header_feed_fields

    cols = ("order_number string, subtype string, store string, terminal string, loyalty_id bigint, "
            "customer_id bigint, transaction_ts timestamp_ntz, created_ts timestamp_ntz, submit_date date")
    t = dt.datetime(2026, 5, 1, 23, 59)
    # Made-up headers with odd stores, terminals and subtypes.
    rows = [
        ("1", "Web ALPHA order", "7", "3", None, None, t, dt.datetime(2026, 5, 4, 1), None),
        ("2", "  beta then alpha ", "1234567", "12345", 9, 4, t, t, D(2026, 5, 2)),
        ("3", None, None, None, 1, 5, t, t, D(2026, 4, 30)),
        # Made-up look-alike text: the A with a ring is not an ASCII A.
        ("4", "ALPHÅ kiosk", "00042", "", None, 6, t, t, D(2026, 5, 1)),
    ]
    got = {r.order_number: tuple(r)[1:] for r in header_feed_fields(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        "1": ("00007", "ALPHA", "3", 3, "guest", "20260501", 0),
        "2": ("1234567", "BETA", "45", 1, "member", "20260501", 4),
        "3": (None, "OTHER", None, -1, "member", "20260501", 5),
        "4": ("00042", "OTHER", "", 0, "guest", "20260501", 6),
    }
