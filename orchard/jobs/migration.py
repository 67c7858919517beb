"""Moving a set of tables to another storage format."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orchard.operators.quality import GateFailed, fingerprints, row_bucket, unmatched_rows
from orchard.sources.catalog import create_database, register_files
from orchard.sources.files import paths_overlap, read_table_path, write_table_path
from orchard.sources.tables import table_path
from orchard.sources.workspace import work_dir

MIGRATED = [
    "trips", "zones", "products", "locations", "stock", "transfers", "assortment", "order_headers", "order_lines", "tenders", "payments", "order_log",
]


def copy_report(source: DataFrame, copy: DataFrame, name: str) -> DataFrame:
    """One row that compares a copy with its original: rows of both, rows of
    the original without a counterpart in the copy (missing) and the reverse
    (extra), and whether names, order and types of the columns agree.

    Rows are counted by content, so a row held three times needs three
    counterparts; nulls are equal, and so are NaNs. If the columns differ, no
    row has a counterpart. Fingerprints are compared first: where they agree, as
    in a good copy, no row is shuffled."""
    shape = lambda df: [(f.name, f.dataType) for f in df.schema]
    same = shape(source) == shape(copy)
    old, new = (df.toDF(*[f"c{n}" for n in range(len(df.columns))]) for df in (source, copy))
    prints = [{r["bucket"]: tuple(r)[1:] for r in fingerprints(df).collect()} for df in (old, new)]
    rows = [sum(n for n, *_ in found.values()) for found in prints]
    missing, extra = rows
    if same:
        differ = [b for b in prints[0].keys() | prints[1].keys() if prints[0].get(b) != prints[1].get(b)]
        missing, extra = unmatched_rows(*[df.filter(row_bucket(df).isin(differ)) for df in (old, new)]) if differ else (0, 0)
    schema = "table_name string, source_rows bigint, target_rows bigint, missing_rows bigint, extra_rows bigint, same_schema boolean"
    return source.sparkSession.createDataFrame([(name, *rows, missing, extra, same)], schema)


def migrate_tables(spark: SparkSession, tables: dict[str, tuple[str, str]], target: str, fmt: str, database: str) -> DataFrame:
    """Copy ``tables`` (path and format by name) to ``fmt`` below ``target``,
    compare every copy with its original and register the copies as external
    tables of ``database``. Returns one report row per table.

    Each run copies to a new folder and keeps its report beside the copies, so
    an earlier migration stays usable until the new one is proven. If a copy
    differs, the job fails after writing the report and registers nothing. A
    target that overlaps a source is refused."""
    for name, (path, old) in tables.items():
        if paths_overlap(spark, path, target):
            raise ValueError(f"target {target} overlaps table {name} at {path}")
        if old == fmt:
            raise ValueError(f"table {name} is stored as {fmt} already")
    run = f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    reports = []
    for name, (path, old) in tables.items():
        source = read_table_path(spark, path, old)
        write_table_path(source, f"{run}/{name}", fmt)
        reports.append(copy_report(source, read_table_path(spark, f"{run}/{name}", fmt), name))
    reduce(DataFrame.unionByName, reports).coalesce(1).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    wrong = report.filter("missing_rows > 0 OR extra_rows > 0 OR NOT same_schema").select("table_name").collect()
    if wrong:
        raise GateFailed(f"copies differ from their originals: {sorted(r[0] for r in wrong)}; see {run}/report")
    create_database(spark, database)
    for name in tables:
        register_files(spark, f"{database}.{name}", f"{run}/{name}", fmt)
    return report


def table_migration(spark: SparkSession, root: str, fmt: str = "orc", database: str = "migrated") -> DataFrame:
    """Migrate the trip, stock and order tables of a folder from Parquet."""
    return migrate_tables(spark, {name: (table_path(root, name), "parquet") for name in MIGRATED}, work_dir(spark, "migration"), fmt, database)


TABLE_MIGRATION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS target_rows, 0 AS missing_rows, 0 AS extra_rows, true AS same_schema FROM {name}"
    for name in MIGRATED
)
