"""Join operators on small hand-built tables."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from orchard.operators.joins import join_date_band, left_join_spread_nulls


def test_spread_null_left_join_equals_left_join(spark):
    left = spark.createDataFrame(
        [(i, None if i % 4 else f"o{i % 7}") for i in range(400)] + [(1000, "o1"), (1000, "o1")],
        "id int, ref string",
    )
    right = spark.createDataFrame([("o1", 1), ("o1", 2), ("o2", 3), (None, 4), ("o9", 5)], "code string, v int")
    got = left_join_spread_nulls(left, right, [("ref", "code")])
    want = left.join(right, left["ref"] == right["code"], "left")
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_null_keys_do_not_share_one_partition(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(20000).select(F.col("id"), F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).alias("ref"))
        right = spark.range(0, 20000, 100).select(F.col("id").cast("string").alias("code"))
        j = left_join_spread_nulls(left, right, [("ref", "code")])
        parts = j.filter(F.col("ref").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert j.filter(F.col("code").isNotNull()).count() == 200
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("days", [0, 1, 3])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_date_band_join_equals_comparing_all_pairs(spark, days, how):
    start = date(1969, 12, 20)  # spans cross the zero of the calendar
    on_day = [None if n % 9 == 4 else start + timedelta(days=n) for n in range(40)]
    log = [(n, "often", "s1", day) for n, day in enumerate(on_day)]
    log += [(100, "once", "s1", start), (100, "once", "s1", start), (101, None, "s1", start), (102, "often", None, None)]
    lines = [("often", "s1", day, n) for n, day in enumerate(reversed(on_day))]
    lines += [("once", "s1", None, 200), ("once", "s2", start, 201), (None, "s1", None, 202), ("often", None, start, 203)]
    left = spark.createDataFrame(log, "id int, code string, store string, day date")
    right = spark.createDataFrame(lines, "r_code string, r_store string, r_day date, r_id int")

    def meets(a, b):
        near = b[2] is None or (a[3] is not None and abs((a[3] - b[2]).days) <= days)
        return None not in a[1:3] and a[1:3] == b[:2] and near

    want = [a + b for a, b in product(log, lines) if meets(a, b)]
    if how == "left":
        want += [a + (None,) * 4 for a in log if not any(meets(a, b) for b in lines)]
    got = join_date_band(left, right, [("code", "r_code"), ("store", "r_store")], "day", "r_day", days, how)
    assert got.columns == left.columns + right.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
