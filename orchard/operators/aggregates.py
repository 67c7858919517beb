"""Aggregation and deduplication operators.

All of them are hash aggregates with a map-side partial step, so a key that
holds a large share of the rows is reduced inside each task before the
shuffle; none gathers a group's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Column, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in rest])
    agg = F.max_by(row, order) if latest else F.min_by(row, order)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    The survivor is defined when rows equal in the keys and ``order_col`` are
    identical, as for versioned records."""
    return _pick(df, keys, F.col(order_col), latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    return _pick(df, keys, F.col(order_col), latest=False)


def first_record(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The whole smallest record per key in the order of ``order_cols`` (nulls
    first), with the remaining columns as tiebreaks."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ordered = list(order_cols) + rest
    m = F.min(F.struct(*[F.col(c) for c in ordered])).alias("__row")
    return df.groupBy(*keys).agg(m).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in ordered]).select(*df.columns)


def pearson(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are non-null; null when there
    are fewer than two pairs or either side is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    sx = F.stddev_samp(x)
    sy = F.stddev_samp(y)
    denom = F.when((sx > 0) & (sy > 0), sx * sy)
    return F.try_divide(F.covar_samp(x, y), denom)


def sorted_value_lists(df: DataFrame, keys: Sequence[str], value: str, name: str,
                       count_name: str = "rows") -> DataFrame:
    """Per key: the ascending list of the non-null ``value``s, one entry per
    row (repeats repeated), and the key's row count (null values included).

    Rows are first counted per (key, value) with a map-side combine, so a
    key holding a large share of the rows but few distinct values sends one
    row per distinct value through the shuffle. The list is rebuilt from
    the (value, count) pairs; only the output row itself is as long as the
    key's list."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    pairs = F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), "__n"))))
    g = per_value.groupBy(*keys).agg(pairs.alias("__pairs"), F.sum("__n").alias(count_name))
    values = F.flatten(F.transform("__pairs", lambda p: F.array_repeat(p["v"], p["__n"].cast("int"))))
    return g.select(*keys, values.alias(name), count_name)
