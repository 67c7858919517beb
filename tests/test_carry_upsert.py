"""Values carried over a whole table, upserts by partial keys, nested types."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from orchard.jobs import documents, trips
from orchard.operators.carry import carry_forward, running_total
from orchard.operators.upsert import load_by_partial_key
from orchard.operators.windows import forward_fill
from orchard.plans.repair import conform_schema
from orchard.sources.catalog import store_locations_tables
from tests.oracle import assert_same, duck

KEYS = ["a", "b", "c", "d"]
FEED = "a bigint, b string, c string, d string, amount double"


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
@pytest.mark.parametrize("name", ["trip_gap_fill", "trips_in_progress"])
def test_trip_jobs_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(trips, name)(spark, root), duck(root), getattr(trips, f"{name.upper()}_SQL"))


def test_values_are_carried_over_all_ranges(spark):
    rng = random.Random(1)
    rows = [(None if rng.random() < 0.02 else rng.randint(0, 300), rng.choice([None, None, None, 1, 2, 3]) if rng.random() < 0.2 else None, i) for i in range(900)]
    rows += [(150, None, i) for i in range(500)]  # a frequent position
    df = spark.createDataFrame(rows, "at int, value int, _position int").repartition(7)
    known = {}
    for at, value, _ in rows:
        if at is not None and value is not None:
            known[at] = min(value, known.get(at, value))
    want = [(at, value if value is not None or at is None else known.get(max((k for k in known if k <= at), default=None)), i) for at, value, i in rows]
    for ranges in (1, 4, 40):
        got = carry_forward(df, ["value"], "at", ranges)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        assert sorted(map(str, carry_forward(got, ["value"], "at", ranges).collect())) == sorted(map(str, got.collect()))
    assert forward_fill(df, ["value"], "at").filter("value IS NULL").count() == sum(v is None for _, v, _ in want)


def test_running_totals(spark):
    rows = [(5, 2), (1, 1), (1, 1), (None, 9), (3, None), (9, -4)]
    for ranges in (1, 5):
        assert {tuple(r) for r in running_total(spark.createDataFrame(rows, "at int, n int"), "n", "at", ranges=ranges).collect()} == {(1, 2), (3, 2), (5, 4), (9, 0)}
    assert running_total(spark.createDataFrame([], "at int, n int"), "n", "at").count() == 0


def test_a_feed_updates_one_row_each_and_can_be_loaded_again(spark, scratch_dir):
    load = lambda rows, n, run: load_by_partial_key(spark, f"{scratch_dir}/table", f"{scratch_dir}/staging{run}", spark.createDataFrame(rows, FEED), KEYS, n, buckets=4)
    load([(1, "x", "1", "o", None), (1, "x", "2", "o", None), (2, "x", "1", "o", None), (3, "y", None, None, 1.0), (4, None, "1", "p", None)], 1, 0)
    feed = [
        (1, "x", None, None, None),  # known in part: the first of two rows
        (None, "x", "1", "o", 5.0), (2, "x", "1", "o", 7.0), (2, "x", "1", "o", 7.0), (3, "y", None, None, None),
        (4, None, "1", "p", 8.0), (None, None, "1", "p", 9.0), (5, "x", None, None, 2.0), (5, "x", "3", "q", 3.0),
    ]
    want = {
        (1, "x", "1", "o", 5.0, 1, 2), (1, "x", "2", "o", None, 1, 1), (2, "x", "1", "o", 7.0, 1, 2), (3, "y", None, None, 1.0, 1, 2), (4, None, "1", "p", 8.0, 1, 2),
        (None, None, "1", "p", 9.0, 2, 2), (5, "x", None, None, 2.0, 2, 2), (5, "x", "3", "q", 3.0, 2, 2),
    }
    for run in (1, 2):
        got = [tuple(r) for r in load(feed, 2, run).collect()]
        assert len(got) == len(want) and set(got) == want


def test_only_the_inner_value_that_does_not_fit_is_lost(spark, scratch_dir):
    lines = [
        {"order_number": "1", "customer_id": "x", "lines": [{"line_number": "1", "units": "n/a", "line_total": 2}, None, "junk", {"units": "3"}], "payments": "[{\"amount\":\"1.5\"}]"},
        {"order_number": 2, "lines": "none", "payments": [], "transaction_ts": "2026-05-01 10:00:00.000001", "extra": 1}, {},
    ]
    broken = ['{"order_number": "3', "", "[1]", "plain text"]
    spark.createDataFrame([(json.dumps(x) if isinstance(x, dict) else x,) for x in lines + broken], "value string").coalesce(1).write.text(f"{scratch_dir}/in")
    got = documents.load_documents(spark, f"{scratch_dir}/in", f"{scratch_dir}/orders").collect()
    assert sorted(r.line_text for r in got if not r.accepted) == sorted(broken)
    good = {r.order_number: r for r in got if r.accepted}
    assert [e and (e.line_number, e.units, e.line_total) for e in good["1"].lines] == [("1", None, 2.0), None, None, (None, 3.0, None)]
    assert good["1"].customer_id is None and good["1"].payments[0].amount == 1.5
    assert (good["2"].lines, good["2"].payments, good["2"].transaction_ts) == (None, [], dt.datetime(2026, 5, 1, 10, 0, 0, 1))
    assert None in good and spark.read.parquet(f"{scratch_dir}/orders/accepted=false").filter("file_name LIKE '%.txt'").count() == 4


def test_nested_columns_conform_by_name(spark):
    df = spark.createDataFrame([(({"x": "1", "y": "z"}), [("7", "b")], "{\"k\": 4}")], "m map<string,string>, l array<struct<n:string,o:string>>, t string")
    row = conform_schema(df, "m map<string,int>, l array<struct<o:string,n:int,p:date>>, t map<string,int>").first()
    assert (row.m, [tuple(e) for e in row.l], row.t) == ({"x": 1, "y": None}, [("b", 7, None)], {"k": 4})


def test_external_tables_keep_all_texts(spark, scratch_dir):
    names = ["\\N", "=\\N", "a\nb", "\r\n x", 'q"uo"te', 'x\\"y', "back\\", "", " sp ", "a|b", None]
    df = spark.createDataFrame([(i, n, "Y") for i, n in enumerate(names)], "location long, location_name string, is_sales string")
    got = store_locations_tables(spark, df, f"{scratch_dir}/external", "kept_texts", f"{scratch_dir}/kept_texts.db")
    assert [r.location_name for r in got.orderBy("location").collect()] == names
