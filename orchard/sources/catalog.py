"""Session catalog: databases, managed and external tables, and SQL over
named DataFrames.

The helpers restore the session's current database when they change it, so
a caller's later unqualified table names still resolve as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orchard.sources.files import NULL_MARKER, protect_marker, restore_marker


def sql_over_views(spark: SparkSession, text: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL text in which ``{name}`` stands for the DataFrame passed as
    ``name`` and ``:key`` for the literal ``params[key]``. Spark binds each
    DataFrame to a view of its own for this query, so nothing is left in the
    session catalog, and parameters are typed literals, never spliced text."""
    return spark.sql(text, args=params, **tables)


def save_managed(df: DataFrame, name: str) -> None:
    """Overwrite a managed table (its files live in the warehouse)."""
    df.write.mode("overwrite").saveAsTable(name)


def save_bucketed(df: DataFrame, name: str, keys: Sequence[str], buckets: int) -> None:
    """Overwrite a managed table stored in ``buckets`` by its join keys, and
    collect statistics of all its columns for the optimizer."""
    df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    df.sparkSession.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_external_csv(spark: SparkSession, name: str, schema: StructType, path: str, sep: str = "|",
                        null_value: str = NULL_MARKER) -> None:
    """(Re)create an external table over delimited files at ``path``, whose
    texts may hold line breaks.
    Dropping it later removes the table from the catalog and keeps the
    files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING csv "
        f"OPTIONS (path '{path}', header 'true', sep '{sep}', nullValue '{null_value.replace(chr(92), chr(92) * 2)}', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', multiLine 'true')"
    )


def register_files(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    """(Re)register the files at ``path`` as external table ``name``. An
    external table of that name is replaced and keeps its files; a managed one
    is refused, since replacing it would delete its rows."""
    if spark.catalog.tableExists(name):
        if table_kind(spark, name) != "EXTERNAL":
            raise ValueError(f"{name} is a managed table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def insert_select(spark: SparkSession, target: str, query: str, **tables: DataFrame) -> None:
    """Append the rows of a query to a table; ``{name}`` in the query stands for
    the DataFrame passed as ``name``."""
    spark.sql(f"INSERT INTO {target} {query}", **tables)


def table_kind(spark: SparkSession, name: str) -> str:
    """``MANAGED`` or ``EXTERNAL``, from ``DESCRIBE TABLE EXTENDED``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Type":
            return r["data_type"]
    raise ValueError(f"no table type reported for {name}")


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` unless the catalog has it. With ``location``
    its managed tables live there; a new location per run keeps a session
    whose catalog forgot an earlier run from colliding with that run's
    leftover table folders."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def store_locations_tables(spark: SparkSession, locations: DataFrame, external_path: str, database: str = "retail",
                           database_location: str | None = None) -> DataFrame:
    """Save ``locations`` as ``<db>.locations`` (managed), create
    ``<db>.store_locations`` as an external CSV table at ``external_path``,
    append the selling locations by query and return the external table
    read by name. Texts that read like the null marker are written so that they
    stay apart from it, and come back unchanged."""
    create_database(spark, database, database_location)
    save_managed(locations, f"{database}.locations")
    create_external_csv(spark, f"{database}.store_locations", locations.schema, external_path)
    insert_select(spark, f"{database}.store_locations", "SELECT * FROM {stored} WHERE is_sales = 'Y'", stored=protect_marker(spark.table(f"{database}.locations")))
    return restore_marker(spark.table(f"{database}.store_locations"))
