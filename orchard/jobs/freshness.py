"""Checks before a daily run: how fresh each source table is, and whether the
tables' references to each other hold."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.dates import within_last_days
from orchard.sources.tables import read_table

# The column that tells when a row was loaded or is dated, for each source table.
LOAD_MARKS = {
    "payments": "loaded_ts", "order_log": "loaded_ts", "order_headers": "created_ts", "order_lines": "created_ts", "tenders": "created_ts",
    "stock": "business_date", "transfers": "created_date", "assortment": "processing_date",
}

# Referring columns, by the column that they refer to.
REFERENCES = {
    "order_headers.order_number": ["order_lines.order_number", "order_lines.original_order_number", "tenders.order_number", "order_log.order_number"],
    "products.sku": ["order_lines.sku", "stock.sku", "transfers.sku", "assortment.sku"],
    "locations.location": ["order_headers.store", "payments.store", "stock.location", "transfers.location", "assortment.location"],
    "zones.zone_id": ["trips.pickup_zone", "trips.dropoff_zone"],
}


def table_freshness(df: DataFrame, name: str, mark: str, as_of: dt.date, days: int) -> DataFrame:
    """One row: rows of ``df``, its latest ``mark`` and the rows marked within
    ``days`` before ``as_of``. A missing mark column gives nulls; without a
    number of days every row is recent."""
    has = mark in df.columns
    recent = F.count_if(within_last_days(mark, days, as_of)) if has else F.lit(None).cast("bigint")
    if days <= 0:
        recent = F.count(F.lit(1))
    latest = F.max(F.col(mark).cast("timestamp_ntz")) if has else F.lit(None).cast("timestamp_ntz")
    return df.agg(F.count(F.lit(1)).alias("total_rows"), latest.alias("latest"), recent.alias("recent_rows")).select(
        F.lit(name).alias("table_name"), F.lit(mark).alias("mark_column"), "total_rows", "latest", "recent_rows"
    )


def source_freshness(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 5, 29), days: int = 7) -> DataFrame:
    """Rows, latest load mark and recent rows of every source table."""
    parts = [table_freshness(read_table(spark, root, name), name, mark, as_of, days) for name, mark in LOAD_MARKS.items()]
    return reduce(DataFrame.unionByName, parts)


def reference_counts(referring: DataFrame, column: str, target: DataFrame, key: str, name: str) -> DataFrame:
    """One row: how many rows of ``referring`` have no value in ``column``, or
    one that ``target`` lacks. Values compare as text. Rows are counted per
    value before the join, so a frequent value costs one row."""
    values = referring.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(key).cast("string").alias("known")).distinct()
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    none = F.lit(0).cast("bigint")
    return values.join(known, F.col("value") == F.col("known"), "left").agg(
        F.coalesce(F.sum("n"), none).alias("total_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), none).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), none).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(name).alias("reference"), "total_rows", "null_rows", "orphan_rows", "orphan_values")


def reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references between all tables, one row per reference."""
    parts = []
    for target, columns in REFERENCES.items():
        table, key = target.split(".")
        known = read_table(spark, root, table)
        for name in columns:
            source, column = name.split(".")
            parts.append(reference_counts(read_table(spark, root, source), column, known, key, name))
    return reduce(DataFrame.unionByName, parts)


_FRESHNESS = """
SELECT '{table}' AS table_name, '{mark}' AS mark_column, count(*) AS total_rows, {latest} AS latest, {recent} AS recent_rows FROM {table}"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    _FRESHNESS.format(
        table=table, mark=mark,
        latest="CAST(NULL AS TIMESTAMP)" if table in ("order_lines", "tenders") else f"max(CAST({mark} AS TIMESTAMP))",
        recent="CAST(NULL AS BIGINT)" if table in ("order_lines", "tenders") else f"count(*) FILTER (WHERE CAST({mark} AS DATE) >= DATE '2026-05-21')",
    )
    for table, mark in LOAD_MARKS.items()
)

_REFERENCE = """
SELECT '{table}.{column}' AS reference, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count(*) FILTER (WHERE lost) AS orphan_rows, count(DISTINCT {column}) FILTER (WHERE lost) AS orphan_values
FROM (SELECT {column}, {column} IS NOT NULL AND CAST({column} AS VARCHAR) NOT IN
        (SELECT CAST({key} AS VARCHAR) FROM {target} WHERE {key} IS NOT NULL) AS lost FROM {table})"""

REFERENCE_CHECK_SQL = " UNION ALL ".join(
    _REFERENCE.format(table=name.split(".")[0], column=name.split(".")[1], target=target.split(".")[0], key=target.split(".")[1])
    for target, names in REFERENCES.items() for name in names
)
