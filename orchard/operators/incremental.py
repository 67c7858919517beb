"""High-water marks for incremental loads.

A mark is kept per source table as ``(table_name, column_name, value)`` in
an append-only Parquet folder. The current mark of a table is the greatest
value ever saved, so a batch made only of retried rows, or a rerun after a
crash, can never move it backwards. Jobs save marks only after their output
is written: a crash in between repeats work instead of losing it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.dates import ntz_literal

MARK_SCHEMA = "table_name string, column_name string, value timestamp_ntz"


def rows_after_mark(df: DataFrame, col: str, mark: datetime | Column | None) -> DataFrame:
    """Rows whose ``col`` is strictly later than ``mark``; every row when
    there is no mark."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else ntz_literal(mark)
    return df.filter(F.col(col) > m)


def mark_of(marks: DataFrame, table_name: str) -> datetime | None:
    """The mark value of one table, or None; a one-row lookup."""
    row = marks.filter(F.col("table_name") == table_name).select("value").first()
    return None if row is None else row["value"]


def next_marks(batches: dict[str, tuple[DataFrame, str]], old: DataFrame) -> DataFrame:
    """Next mark per table: the greater of the old mark and the maximum of
    the batch column; the old mark stays when the batch is empty. ``batches``
    maps a table name to (batch rows, mark column)."""
    parts = None
    for name, (batch, col) in batches.items():
        m = batch.agg(F.max(col).alias("value")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.col("value").cast("timestamp_ntz")
        )
        parts = m if parts is None else parts.unionByName(m)
    both = parts.unionByName(old.select("table_name", "column_name", "value"))
    return both.groupBy("table_name", "column_name").agg(F.max("value").alias("value")).filter(
        F.col("value").isNotNull()
    )
