"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its file schema; filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of ``root`` into a name -> DataFrame mapping."""
    return {name: read_table(spark, root, name) for name in names}


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly table ``name`` of ``root``, whether it is
    one file or a folder of files. File stream sources need a folder or a
    glob; a glob also serves a table stored as a single file."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
