"""Windows, date spines and whole-table numbering.

Windows over rows are partitioned by a series key, so each series is handled by
one task and series are spread over the cluster. A daily series is at most a few
thousand rows, whatever the size of the table it came from. A series that is the
whole table is worked on in ranges instead (:mod:`orchard.operators.carry`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.carry import carry_forward


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: str, keys: Sequence[str] = ()) -> DataFrame:
    """Replace nulls in ``cols`` with the last non-null value of earlier rows
    of the same key, in ``order_by`` order; without keys, of the whole table."""
    if not keys:
        return carry_forward(df, cols, order_by)
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def date_spine(df: DataFrame, date_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every calendar day from the first to the last ``date_col`` of each key,
    inclusive, built inside the cluster from the per-key range."""
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
    return bounds.select(*keys, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))


def fill_date_gaps(
    df: DataFrame,
    date_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    filled_col: str = "filled",
) -> DataFrame:
    """One row per key and day between the key's first and last date; days
    without a row carry the last earlier non-null values forward and are
    marked in ``filled_col``.

    ``df`` must hold at most one row per key and date."""
    spine = date_spine(df, date_col, keys)
    present = df.select(*keys, date_col, *value_cols, F.lit(False).alias(filled_col))
    joined = spine.join(present, [*keys, date_col], "left").withColumn(
        filled_col, F.coalesce(F.col(filled_col), F.lit(True))
    )
    return forward_fill(joined, value_cols, date_col, keys).select(*keys, date_col, *value_cols, filled_col)


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ascending ``order_cols`` order (nulls first)
    without moving every row through one task.

    Rows are range-partitioned and sorted on the order columns; each row's
    position within its partition comes from ``monotonically_increasing_id``.
    There are ``partitions`` ranges, by default as many as shuffle
    partitions, so each range is about as large as a shuffle partition.
    The numbered table is checkpointed to the shared checkpoint folder so the
    positions are fixed. Per-partition counts (one row per partition) then
    give each partition's offset. ``order_cols`` should define a total order,
    or ties are numbered in an arbitrary but gap-free way."""
    spark = df.sparkSession
    # Range partitions are sized like shuffle partitions: the session's
    # shuffle partition count is the setting operators scale with the data.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order_cols]
    )
    numbered = ranged.withColumn("__id", F.monotonically_increasing_id()).withColumn(
        "__part", F.shiftright(F.col("__id"), 33)
    )
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    out = numbered.join(F.broadcast(offsets), "__part")
    return out.select(
        (F.col("__offset") + (F.col("__id") - F.col("__first")) + F.lit(1)).alias(name),
        *[F.col(c) for c in df.columns],
    )
