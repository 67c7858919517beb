"""Database tables over JDBC.

A JDBC read is one query per partition against the database, so a large
table must be read with a partition column and bounds: Spark then issues
``num_partitions`` range queries in parallel instead of pulling the whole
table through one connection. Filters and column selections applied to the
result are pushed into those queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orchard.sources.catalog import save_managed


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | str | None = None, upper: int | str | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` at ``url``. ``properties`` carries user, password and
    driver. With ``partition_column`` (numeric, date or timestamp) and its
    ``lower``/``upper`` bounds the scan is split into ``num_partitions``
    ranges; the bounds only shape the ranges, no row is filtered out."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", num_partitions)
        )
    return r.load()


def transfer_tables(spark: SparkSession, url: str, names: Iterable[str], properties: Mapping[str, str] | None = None,
                    persist: bool = False, database: str | None = None,
                    partitioning: Mapping[str, tuple[str, int | str, int | str, int]] | None = None) -> dict[str, DataFrame]:
    """Load each named table as a temporary view of the same name and, with
    ``persist``, also copy it into the warehouse as a managed table (in
    ``database`` when given). ``partitioning`` maps a table to (column,
    lower, upper, partitions) for a parallel read. Returns the DataFrames."""
    out: dict[str, DataFrame] = {}
    for name in names:
        part = (partitioning or {}).get(name)
        if part:
            df = read_jdbc(spark, url, name, properties, part[0], part[1], part[2], part[3])
        else:
            df = read_jdbc(spark, url, name, properties)
        df.createOrReplaceTempView(name)
        if persist:
            save_managed(df, f"{database}.{name}" if database else name)
        out[name] = df
    return out
