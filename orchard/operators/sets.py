"""Unions of tables with differing column sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_fill_missing(*dfs: DataFrame) -> DataFrame:
    """Union by column name; a column a table lacks is null on its rows.
    Columns keep the order in which they are first seen."""
    if not dfs:
        raise ValueError("union_fill_missing needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
