"""Aggregation operators on small hand-built tables."""

from __future__ import annotations

from collections import defaultdict

from orchard.operators.aggregates import sorted_value_lists


def test_sorted_value_lists_match_brute_force(spark):
    # One hot order with many repeated SKUs, some null SKUs, a key with
    # only null values and an ordinary key.
    rows = [("hot", "b") for _ in range(300)] + [("hot", "a") for _ in range(5)] + [("hot", None), ("hot", "10")]
    rows += [("nulls", None), ("nulls", None), ("plain", "z"), ("plain", "y"), (None, "k")]
    df = spark.createDataFrame(rows, "order_number string, sku string")
    got = {r.order_number: (r.skus, r.n) for r in sorted_value_lists(df, ["order_number"], "sku", "skus", "n").collect()}
    want: dict = defaultdict(lambda: ([], 0))
    for k, v in rows:
        vals, n = want[k]
        want[k] = (vals + ([v] if v is not None else []), n + 1)
    assert got == {k: (sorted(v), n) for k, (v, n) in want.items()}
