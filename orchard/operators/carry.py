"""Carrying values along an order over a whole table.

A running value over all rows needs every earlier row, but not in one task. The
distinct positions of the order are cut into ranges; each range is worked on by
itself, and only one row per range, what it passes on, is put in sequence. Rows
are reduced to their position first, so a position that most rows share costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _in_ranges(positions: DataFrame, order_by: str, ranges: int | None) -> DataFrame:
    """One row per position, with the number of its range as ``_range``. The
    ranges are written to the checkpoint folder, so that they stay as they are."""
    spark = positions.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return positions.repartitionByRange(n, order_by).withColumn("_range", F.spark_partition_id()).checkpoint()


def _earlier_ranges() -> WindowSpec:
    return Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def carry_forward(df: DataFrame, cols: Sequence[str], order_by: str, ranges: int | None = None) -> DataFrame:
    """Replace nulls in ``cols`` by the value known last, up to and including
    the row's own position in ``order_by``, over the whole table.

    If rows at one position know different values, the smallest counts. A null
    stays if nothing is known yet, or if the row has no position. Filled values
    are never passed on, so filling twice changes nothing. Only rows with a null
    are joined; the others are read and returned as they are."""
    # Longer than any column's name, so that both sides of the join differ.
    position = "_" * (1 + max(map(len, df.columns)))
    known = {c: f"{position}{i}" for i, c in enumerate(cols)}
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(c).isNull()
    positions = df.filter(F.col(order_by).isNotNull()).groupBy(F.col(order_by).alias(position)).agg(*[F.min(c).alias(k) for c, k in known.items()])
    placed = _in_ranges(positions, position, ranges)
    last = placed.groupBy("_range").agg(*[F.max_by(k, F.when(F.col(k).isNotNull(), F.col(position))).alias(k) for k in known.values()])
    before = last.select("_range", *[F.last(k, ignorenulls=True).over(_earlier_ranges()).alias(f"{k}_before") for k in known.values()])
    so_far = Window.partitionBy("_range").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = placed.join(F.broadcast(before), "_range").select(
        position, *[F.coalesce(F.last(k, ignorenulls=True).over(so_far), F.col(f"{k}_before")).alias(k) for k in known.values()]
    )
    value = lambda c: F.coalesce(F.col(c), F.col(known[c])).alias(c) if c in known else F.col(c)
    joined = df.filter(missing).join(filled, F.col(order_by) == F.col(position), "left").select(*map(value, df.columns))
    return df.filter(~missing).unionByName(joined)


def running_total(df: DataFrame, amount: str | Column, order_by: str, name: str = "total", ranges: int | None = None) -> DataFrame:
    """One row per position of ``order_by`` with the sum of ``amount`` over all
    rows up to and including it. Rows without a position are left out."""
    value = F.col(amount) if isinstance(amount, str) else amount
    positions = df.filter(F.col(order_by).isNotNull()).groupBy(order_by).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    placed = _in_ranges(positions, order_by, ranges)
    before = placed.groupBy("_range").agg(F.sum("_sum").alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(_earlier_ranges()), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_range").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(before), "_range").select(order_by, (F.sum("_sum").over(so_far) + F.col("_before")).alias(name))
