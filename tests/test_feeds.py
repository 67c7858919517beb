"""Delivered feeds, order documents and stock continuity on small made-up
rows, and against SQL on the data folders."""

from __future__ import annotations

import datetime as dt

import pytest

from orchard.functions.dates import parse_dates
from orchard.jobs import continuity, documents, intake
from tests.oracle import assert_same, duck

STOCK = "business_date date, company int, location bigint, sku int, on_hand int, damaged int, lost int, reserve_merchandise int, reserve_picking int"
LOCATIONS = "location bigint, is_inventory string, country string, is_sales string, is_damage string"
AS_OF = dt.date(2026, 5, 29)


def positions(spark, *weeks):
    """Stock of one position per week of daily units; '-' means no row."""
    rows = [(AS_OF - dt.timedelta(days=7 - d), 1, 700, sku, units, 0, 0, 0, 0) for sku, week in enumerate(weeks) for d, units in enumerate(week) if units != "-"]
    return spark.createDataFrame(rows * 2, STOCK)


def test_continuity_by_hand(spark):
    stock = positions(spark, [5, "-", 1, None, 0, 3, 1], [None, "-", "-", "-", "-", "-", "-"], ["-", "-", 2, "-", "-", "-", "-"], [0, 0, 9, 0, 0, 0, 2])
    got = continuity.position_continuity(stock, spark.createDataFrame([], LOCATIONS), AS_OF).orderBy("sku").collect()
    assert [tuple(r)[3:] for r in got] == [(7, 3, 3, False), (0, 0, 0, None), (5, 5, 0, True), (7, 2, 3, True)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_continuity_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(continuity.stock_continuity(spark, root), duck(root), continuity.STOCK_CONTINUITY_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_documents_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["order_number"]: r for r in documents.order_documents(spark, root).collect()}
    want = duck(root).sql(documents.ORDER_DOCUMENTS_SQL).fetchall()
    assert len(got) == len(want)
    entries = lambda items: [tuple(i.values()) if isinstance(i, dict) else tuple(i) for i in items]
    for row in want:
        found = got[row[0]]
        assert tuple(found)[1:4] == row[1:4] and found["paid_by_gift"] == row[6]
        assert entries(found["lines"]) == entries(row[4]) and entries(found["payments"]) == entries(row[5])


def test_dates_in_several_patterns(spark):
    texts = {"2026-05-03": (2026, 5, 3), "03-05-2026": (2026, 5, 3), "03-05-26": (2026, 5, 3), "03-May-26": (2026, 5, 3), "1999-12-31": (1999, 12, 31),
             "29-02-24": (2024, 2, 29), "29-02-2026": None, "31-02-2026": None, "soon": None, "2026-05-03 ": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_dates("t", intake.SUBMIT_DATE_PATTERNS).alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == {t: d and dt.date(*d) for t, d in texts.items()}


def test_profile_finds_the_first_type_that_fits(spark):
    rows = [("1", "04", "1.5", "2026-05-03", "2026-05-03 10:00:00", None, " 1", "9223372036854775808", "2026-02-30"),
            ("-20", "5", "2e3", "", "2026-05-03 10:00:00.25", "", "1", "1", "2026-02-03")]
    got = intake.profile_feed(spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(9))), "f")
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["column_type"] for r in rows] == ["bigint", "string", "double", "date", "timestamp", "unknown", "string", "double", "string"]
    assert [r["null_rows"] for r in rows] == [0, 0, 0, 1, 0, 2, 0, 0, 0] and {r["total_rows"] for r in rows} == {2}


def test_profile_of_an_empty_feed(spark):
    (row,) = intake.profile_feed(spark.createDataFrame([], "a string"), "f").collect()
    assert tuple(row) == ("f", "a", 1, "unknown", 0, 0, 0)


def test_sales_of_both_feeds_count_once(spark):
    history = spark.createDataFrame(
        [("01", "1", "8", "x", "S", 50102, 5, 1.0, 2.345), ("02", "1", "8", None, "S", 260515, 2359, 1.0, 1.0)],
        "a string, b string, c string, d string, e string, f int, g int, h double, i double")
    daily = spark.createDataFrame(
        [("02", "1", "8", None, "S", "15-05-2026", "23:59:59", 1.0, 1.0)],
        "o string, l string, s string, k string, t string, d string, c string, u double, m double")
    got = {r["order_number"]: r for r in intake.unite_sales(history, daily).collect()}
    assert {k: (r["feed"], r["sold_at"], str(r["line_total"])) for k, r in got.items()} == {
        "01": ("history", dt.datetime(2005, 1, 2, 0, 5), "2.35"), "02": ("daily", dt.datetime(2026, 5, 15, 23, 59), "1.00")}


def test_every_delivered_line_is_accepted_or_set_aside(spark, scratch_dir):
    names = [f.split()[0] for f in intake.HEADER_SCHEMA.replace("submit_text", "submit_date").split(", ")]
    good = ["1", "2026-05-01 10:00:00.000001", "web", "007", "1", "2", "5", "6", "2026-05-01 10:00:00", "2026-05-01 10:00:00", "03-05-26"]
    no_date, no_number = [*good[:-1], "31-02-2026"], [*good[:6], "x", *good[7:]]
    lines = [",".join(row) for row in (names, good, no_date, no_number, good[:4], [*good, "more"])]
    spark.createDataFrame([("\n".join(lines),)], "value string").write.text(f"{scratch_dir}/csv")
    got = intake.load_headers(spark, f"{scratch_dir}/csv", f"{scratch_dir}/table").collect()
    assert sorted((r.accepted, r.line_text or "") for r in got) == sorted([(True, ""), (False, ""), (False, ""), (False, lines[4]), (False, lines[5])])
    assert [r.store for r in spark.read.parquet(f"{scratch_dir}/table/accepted=true").collect()] == ["007"]
    records = ["{" + ", ".join(f"'{n}': '{v}'" for n, v in zip(names, row)) + "}" for row in (good, no_date, no_number)] + ["{'order_number': '1"]
    spark.createDataFrame([(r,) for r in records], "value string").write.text(f"{scratch_dir}/json")
    got = intake.load_headers(spark, f"{scratch_dir}/json", f"{scratch_dir}/table", "json").collect()
    assert sorted((r.accepted, r.line_text or "") for r in got) == sorted([(True, ""), (False, ""), (False, ""), (False, records[3])])


def test_a_large_file_is_read_in_parts(spark, scratch_dir):
    spark.range(200_000, numPartitions=1).selectExpr("id", "repeat('x', 60) AS t").write.option("header", True).csv(scratch_dir, mode="overwrite")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        parts = [intake.read_csv(spark, scratch_dir, multi_line=m).rdd.getNumPartitions() for m in (False, True)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[0] > 8 and parts[1] == 1
